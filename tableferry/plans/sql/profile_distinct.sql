SELECT 'payment_id' AS column_names, CAST(count(DISTINCT payment_id) + max(CASE WHEN payment_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'merchant_id' AS column_names, CAST(count(DISTINCT merchant_id) + max(CASE WHEN merchant_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'customer_ref' AS column_names, CAST(count(DISTINCT customer_ref) + max(CASE WHEN customer_ref IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'amount' AS column_names, CAST(count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'fee' AS column_names, CAST(count(DISTINCT CASE WHEN fee = 0 THEN 0.0 ELSE fee END) + max(CASE WHEN fee IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'currency' AS column_names, CAST(count(DISTINCT currency) + max(CASE WHEN currency IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'status' AS column_names, CAST(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'created_at' AS column_names, CAST(count(DISTINCT created_at) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'booked_on' AS column_names, CAST(count(DISTINCT booked_on) + max(CASE WHEN booked_on IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'is_refund' AS column_names, CAST(count(DISTINCT is_refund) + max(CASE WHEN is_refund IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'note' AS column_names, CAST(count(DISTINCT note) + max(CASE WHEN note IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'tags' AS column_names, CAST(count(DISTINCT tags) + max(CASE WHEN tags IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'attrs' AS column_names, CAST(count(DISTINCT attrs) + max(CASE WHEN attrs IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
UNION ALL SELECT 'loaded_at' AS column_names, CAST(count(DISTINCT loaded_at) + max(CASE WHEN loaded_at IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS num_distinct FROM wh_payments
