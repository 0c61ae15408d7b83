-- The 100 visitors with the most hits.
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
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank_no, ip,
  count(*) AS hits, count_if(is_purchase) AS purchases,
  count(*) / (SELECT count(*) FROM hit_log) AS share
FROM hits WHERE ip IS NOT NULL GROUP BY ip
QUALIFY rank_no <= 100
