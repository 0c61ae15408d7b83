-- Each search with the purchase of its journey, by the join definition.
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
numbered AS (
  SELECT *,
    coalesce(sum(CASE WHEN is_purchase THEN 1 ELSE 0 END) OVER (
      PARTITION BY ip ORDER BY t ASC NULLS FIRST, hit_id ASC
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS journey_num
  FROM hits
),
ranked AS (
  SELECT *,
    CAST(row_number() OVER (
      PARTITION BY ip, journey_num, is_search ORDER BY t DESC NULLS LAST, hit_id DESC) AS INTEGER) AS event_seq_no
  FROM numbered
),
final AS (
  SELECT *,
    CASE WHEN is_search AND event_seq_no <> 1 THEN -1 ELSE journey_num END::BIGINT AS final_journey,
    coalesce(is_search, false) OR event_seq_no = 1 AS keep
  FROM ranked
),
journeys AS (
  SELECT hit_id, ip, final_journey AS journey_num, is_search, is_purchase, referrer, product_list
  FROM final WHERE keep
)
SELECT s.hit_id, s.ip, s.journey_num, s.referrer, p.hit_id AS purchase_hit_id, p.product_list
FROM journeys s
LEFT JOIN journeys p
  ON p.is_purchase AND s.ip IS NOT NULL AND s.journey_num <> -1
 AND p.ip = s.ip AND p.journey_num = s.journey_num
WHERE s.is_search
