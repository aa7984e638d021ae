SELECT DISTINCT table_catalog, table_schema, table_name
FROM catalog_columns
WHERE table_schema = 'SALES_0000'
