-- Storage notices against loaded hit rows per file.
WITH created AS (
  SELECT *, url_decode(replace(object_key, '+', ' ')) AS k
  FROM file_arrivals WHERE starts_with(event_name, 'ObjectCreated:')
),
n AS (SELECT k AS object_key, count(DISTINCT sequencer) AS uploads, count(*) AS deliveries
  FROM created WHERE starts_with(k, 'input/') GROUP BY k),
h AS (SELECT source_file AS object_key, count(*) AS hit_rows FROM hit_log GROUP BY source_file)
SELECT coalesce(n.object_key, h.object_key) AS object_key,
  coalesce(uploads, 0)::BIGINT AS uploads, coalesce(deliveries, 0)::BIGINT AS deliveries,
  coalesce(hit_rows, 0)::BIGINT AS hit_rows,
  CASE WHEN coalesce(hit_rows, 0) = 0 THEN 'no_hits' WHEN coalesce(uploads, 0) = 0 THEN 'no_notice'
       WHEN uploads > 1 THEN 'reuploaded' ELSE 'ok' END AS status
FROM n FULL OUTER JOIN h ON n.object_key = h.object_key
