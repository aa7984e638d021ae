WITH tagged AS (
  SELECT payment_id, merchant_id, customer_ref, amount, CASE WHEN fee = 0 THEN 0.0 ELSE fee END AS fee, currency, status,
         created_at, booked_on, is_refund, note, tags, attrs, loaded_at, 1 AS s, 0 AS t FROM wh_payments
  UNION ALL
  SELECT payment_id, merchant_id, customer_ref, amount, CASE WHEN fee = 0 THEN 0.0 ELSE fee END AS fee, currency, status,
         created_at, booked_on, is_refund, note, tags, attrs, loaded_at, 0 AS s, 1 AS t FROM lake_payments),
m AS (SELECT payment_id, merchant_id, customer_ref, amount, fee, currency, status, created_at, booked_on, is_refund,
             note, tags, attrs, loaded_at, sum(s) AS s, sum(t) AS t
      FROM tagged GROUP BY ALL),
summary AS (
  SELECT CAST(coalesce(sum(s), 0) AS BIGINT) AS source_count, CAST(coalesce(sum(t), 0) AS BIGINT) AS target_count,
         CAST(count(*) FILTER (WHERE s > 0 AND t = 0) AS BIGINT) AS total_unmatched_rows,
         CAST(coalesce(sum(greatest(s - t, 0)), 0) AS BIGINT) AS missing_rows,
         CAST(coalesce(sum(greatest(t - s, 0)), 0) AS BIGINT) AS extra_rows
  FROM m)
SELECT total_unmatched_rows FROM summary
