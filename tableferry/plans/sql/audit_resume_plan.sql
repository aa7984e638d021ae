WITH work AS (
  SELECT DISTINCT CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END AS table_schema,
         source_tab AS table_name
  FROM copy_manifest WHERE source_tab <> ''),
state AS (
  SELECT dataset, table_name, status
  FROM (SELECT *, row_number() OVER (PARTITION BY dataset, table_name ORDER BY seq DESC, event_id DESC) AS rn
        FROM run_events) WHERE rn = 1)
SELECT w.table_schema, w.table_name FROM work w
WHERE NOT EXISTS (SELECT 1 FROM state s WHERE s.dataset = w.table_schema AND s.table_name = w.table_name
                  AND s.status IN ('F', 'E'))
