SELECT 'FIN_0000.WH_PAYMENTS' AS label, s.n AS source_count, t.n AS target_count, s.n - t.n AS count_diff,
       s.n = t.n AS counts_match
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM wh_payments) s, (SELECT CAST(count(*) AS BIGINT) AS n FROM lake_payments) t
