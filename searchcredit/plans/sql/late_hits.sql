-- Hits older than the newest hit of files that arrived strictly earlier.
WITH ws AS (
  -- White space stripped around numbers and codes.
  SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c
),
hits AS (
  SELECT
    h.hit_id,
    h.source_file,
    NULLIF(h.ip, '') AS ip,
    CASE WHEN regexp_full_match(trim(h.hit_time_gmt, ws.c), '-?[0-9]{1,18}')
         THEN CAST(trim(h.hit_time_gmt, ws.c) AS BIGINT) END AS t,
    coalesce(ltrim(trim(h.event_list, ws.c), '0') = '1', false) AS is_purchase,
    CASE WHEN h.referrer IS NULL OR h.referrer = '' THEN NULL
         ELSE regexp_matches(h.referrer, (SELECT string_agg(domain, '|') FROM search_engines)) END AS is_search,
    NULLIF(h.referrer, '') AS referrer,
    NULLIF(h.product_list, '') AS product_list
  FROM hit_log h, ws
),
created AS (
  SELECT *, url_decode(replace(object_key, '+', ' ')) AS k
  FROM file_arrivals WHERE starts_with(event_name, 'ObjectCreated:')
),
arrival AS (SELECT k AS source_file, min(event_time) AS arrival FROM created GROUP BY k),
files AS (
  SELECT h.source_file, a.arrival, max(h.t) AS max_t
  FROM hits h JOIN arrival a ON a.source_file = h.source_file
  WHERE h.t IS NOT NULL GROUP BY h.source_file, a.arrival
),
marks AS (
  SELECT a.source_file, (SELECT max(f.max_t) FROM files f WHERE f.arrival < a.arrival) AS high_water
  FROM arrival a
)
SELECT h.hit_id, h.source_file, h.t AS hit_time_gmt, m.high_water - h.t AS lateness_seconds
FROM hits h JOIN marks m ON m.source_file = h.source_file
WHERE h.t IS NOT NULL AND h.t < m.high_water
