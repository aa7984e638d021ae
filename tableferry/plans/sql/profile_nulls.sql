SELECT 'payment_id' AS column_names, CAST(count(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'merchant_id' AS column_names, CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'customer_ref' AS column_names, CAST(count(*) FILTER (WHERE customer_ref IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'amount' AS column_names, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'fee' AS column_names, CAST(count(*) FILTER (WHERE fee IS NULL OR isnan(fee)) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'currency' AS column_names, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'status' AS column_names, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'created_at' AS column_names, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'booked_on' AS column_names, CAST(count(*) FILTER (WHERE booked_on IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'is_refund' AS column_names, CAST(count(*) FILTER (WHERE is_refund IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'note' AS column_names, CAST(count(*) FILTER (WHERE note IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'tags' AS column_names, CAST(count(*) FILTER (WHERE tags IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'attrs' AS column_names, CAST(count(*) FILTER (WHERE attrs IS NULL) AS BIGINT) AS num_null FROM wh_payments
UNION ALL SELECT 'loaded_at' AS column_names, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS num_null FROM wh_payments
