SELECT 'payment_id' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'merchant_id' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'customer_ref' AS column_names, CAST(count(*) FILTER (WHERE customer_ref = '') AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'amount' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'fee' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'currency' AS column_names, CAST(count(*) FILTER (WHERE currency = '') AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'status' AS column_names, CAST(count(*) FILTER (WHERE status = '') AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'created_at' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'booked_on' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'is_refund' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'note' AS column_names, CAST(count(*) FILTER (WHERE note = '') AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'tags' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'attrs' AS column_names, CAST(count(*) FILTER (WHERE attrs = '') AS BIGINT) AS num_blank FROM wh_payments
UNION ALL SELECT 'loaded_at' AS column_names, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS num_blank FROM wh_payments
