SELECT c.table_schema, t.table_catalog, c.table_name, c.column_name, c.ordinal_position, c.data_type, c.is_nullable
FROM catalog_columns c
JOIN catalog_tables t ON c.table_schema = t.table_schema AND c.table_name = t.table_name
WHERE t.table_type = 'BASE TABLE'
ORDER BY c.table_schema, c.table_name, c.ordinal_position
