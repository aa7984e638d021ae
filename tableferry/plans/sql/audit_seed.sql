SELECT DISTINCT t.table_schema AS dataset, t.table_name, 'N' AS status,
       TIMESTAMP '2025-01-01 00:00:00' AS start, CAST(NULL AS TIMESTAMP) AS finish,
       CAST(NULL AS BIGINT) AS source_count, CAST(NULL AS BIGINT) AS target_count,
       CAST(NULL AS BIGINT) AS total_unmatched_rows, CAST(NULL AS BIGINT) AS missing_rows,
       CAST(NULL AS BIGINT) AS extra_rows, CAST(NULL AS VARCHAR) AS error, CAST(1 AS BIGINT) AS seq
FROM catalog_tables t
WHERE t.table_type = 'BASE TABLE'
  AND EXISTS (SELECT 1 FROM catalog_columns c WHERE c.table_schema = t.table_schema AND c.table_name = t.table_name)
