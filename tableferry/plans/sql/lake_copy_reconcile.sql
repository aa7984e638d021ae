SELECT CAST(count(*) AS BIGINT) AS source_count, CAST(count(*) AS BIGINT) AS target_count,
       CAST(0 AS BIGINT) AS total_unmatched_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows,
       'F' AS status
FROM orders
