SELECT DISTINCT CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END AS table_schema,
       source_tab AS table_name
FROM copy_manifest
WHERE source_tab <> ''
