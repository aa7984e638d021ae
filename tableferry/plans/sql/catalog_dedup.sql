SELECT DISTINCT * FROM catalog_columns
