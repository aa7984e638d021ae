SELECT event_id, dataset, table_name, run_id, seq, status,
       CASE WHEN strpos(error, chr(10)) > 0 THEN substr(error, 1, strpos(error, chr(10)) - 1) ELSE error END AS headline,
       CAST(1 + length(error) - length(replace(error, chr(10), '')) AS BIGINT) AS num_lines
FROM (SELECT DISTINCT * FROM run_events WHERE error IS NOT NULL)
