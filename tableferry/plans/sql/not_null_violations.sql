SELECT column_name, null_rows, null_rows > 0 AS violated FROM (
  SELECT 'payment_id' AS column_name, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS null_rows FROM lake_payments
  UNION ALL SELECT 'merchant_id', CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) FROM lake_payments
  UNION ALL SELECT 'amount', CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) FROM lake_payments
  UNION ALL SELECT 'currency', CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) FROM lake_payments
  UNION ALL SELECT 'status', CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM lake_payments
  UNION ALL SELECT 'created_at', CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) FROM lake_payments)
