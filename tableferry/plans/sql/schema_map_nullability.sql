SELECT is_nullable,
       CASE WHEN is_nullable = 'NO' THEN 'NOT NULL' WHEN is_nullable = 'YES' THEN '' ELSE is_nullable END AS constraint_text
FROM (SELECT DISTINCT is_nullable FROM catalog_columns)
