SELECT dataset, table_name, event_id, run_id, seq, status, start, finish, source_count, target_count,
       total_unmatched_rows, missing_rows, extra_rows, error
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, table_name ORDER BY seq DESC, event_id DESC) AS rn
      FROM run_events)
WHERE rn = 1
