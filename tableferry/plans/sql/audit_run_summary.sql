WITH ev AS (SELECT DISTINCT * FROM run_events),
final AS (
  SELECT run_id, dataset, table_name, status, target_count
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, table_name ORDER BY seq DESC, event_id DESC) AS rn
        FROM ev) WHERE rn = 1),
counts AS (
  SELECT run_id,
         CAST(count(*) AS BIGINT) AS num_tables,
         CAST(count(*) FILTER (WHERE status = 'F') AS BIGINT) AS finished,
         CAST(count(*) FILTER (WHERE status = 'E') AS BIGINT) AS errors,
         CAST(count(*) FILTER (WHERE status = 'L') AS BIGINT) AS loading,
         CAST(count(*) FILTER (WHERE status = 'N') AS BIGINT) AS not_started,
         CAST(coalesce(sum(target_count) FILTER (WHERE status IN ('F', 'E')), 0) AS BIGINT) AS rows_copied
  FROM final GROUP BY run_id),
spans AS (SELECT run_id, min(start) AS first_start, max(finish) AS last_finish FROM ev GROUP BY run_id)
SELECT c.run_id, num_tables, finished, errors, loading, not_started, first_start, last_finish, rows_copied
FROM counts c JOIN spans s ON c.run_id = s.run_id
