WITH known AS (
  SELECT c.* FROM catalog_columns c
  WHERE EXISTS (SELECT 1 FROM catalog_tables t WHERE t.table_schema = c.table_schema AND t.table_name = c.table_name)),
per_table AS (SELECT table_schema, table_name, count(DISTINCT column_id) AS n FROM known GROUP BY ALL),
listed AS (
  SELECT t.table_schema, count(*) AS n FROM catalog_tables t
  WHERE t.table_type = 'BASE TABLE'
    AND EXISTS (SELECT 1 FROM copy_manifest m
                WHERE CASE WHEN m.schema_name IS NULL OR m.schema_name = '' THEN 'SALES_0000' ELSE m.schema_name END = t.table_schema
                  AND m.source_tab = t.table_name)
  GROUP BY t.table_schema)
SELECT s.table_schema,
  CAST(count(*) FILTER (WHERE s.table_type = 'BASE TABLE') AS BIGINT) AS base_tables,
  CAST(count(*) FILTER (WHERE s.table_type = 'VIEW') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE s.table_type NOT IN ('BASE TABLE', 'VIEW')) AS BIGINT) AS other_tables,
  CAST(coalesce((SELECT count(DISTINCT column_id) FROM known k WHERE k.table_schema = s.table_schema), 0) AS BIGINT) AS columns,
  CAST(coalesce((SELECT count(*) FROM per_table p WHERE p.table_schema = s.table_schema AND p.n > 64), 0) AS BIGINT) AS wide_tables,
  CAST(coalesce((SELECT n FROM listed l WHERE l.table_schema = s.table_schema), 0) AS BIGINT) AS in_manifest,
  CAST(coalesce(sum(s.row_count) FILTER (WHERE s.table_type = 'BASE TABLE'), 0) AS BIGINT) AS total_rows
FROM catalog_tables s
GROUP BY s.table_schema
