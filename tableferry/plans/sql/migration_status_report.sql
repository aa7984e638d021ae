WITH work AS (
  SELECT DISTINCT CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END AS table_schema,
         source_tab AS table_name
  FROM copy_manifest WHERE source_tab <> ''),
state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, table_name ORDER BY seq DESC, event_id DESC) AS rn
                 FROM run_events) WHERE rn = 1),
last_err AS (
  SELECT * FROM (SELECT dataset, table_name, error,
                        row_number() OVER (PARTITION BY dataset, table_name ORDER BY seq DESC, event_id DESC) AS rn
                 FROM run_events WHERE error IS NOT NULL) WHERE rn = 1)
SELECT w.table_schema, w.table_name,
       EXISTS (SELECT 1 FROM catalog_tables t WHERE t.table_type = 'BASE TABLE'
               AND t.table_schema = w.table_schema AND t.table_name = w.table_name) AS in_catalog,
       s.status, s.source_count, s.target_count, s.total_unmatched_rows, e.error AS last_error
FROM work w
LEFT JOIN state s ON s.dataset = w.table_schema AND s.table_name = w.table_name
LEFT JOIN last_err e ON e.dataset = w.table_schema AND e.table_name = w.table_name
