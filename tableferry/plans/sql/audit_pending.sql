SELECT dataset, table_name
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, table_name ORDER BY seq DESC, event_id DESC) AS rn
      FROM run_events)
WHERE rn = 1 AND status IN ('N', 'L')
