-- Journeys reaching each shop stage.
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
),
purchases AS (
  SELECT hit_id,
    CASE WHEN product_list IS NULL THEN [NULL::VARCHAR] ELSE string_split(product_list, ',') END AS pieces
  FROM hits WHERE is_purchase
),
items AS (
  SELECT hit_id, CAST(generate_subscripts(pieces, 1) AS INTEGER) AS item_no, unnest(pieces) AS product
  FROM purchases
),
fields AS (
  SELECT i.*, string_split(product, ';') AS f,
    trim(string_split(product, ';')[3], ws.c) AS q,
    trim(string_split(product, ';')[4], ws.c) AS p
  FROM items i, ws
),
priced AS (
  SELECT hit_id, item_no, product,
    product IS NOT NULL AND product <> '' AND (
      len(f) < 4
      OR NOT coalesce(regexp_full_match(q, '[+-]?[0-9]+(\.[0-9]+)?'), false)
      OR NOT coalesce(regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?'), false)) AS is_malformed,
    q, p
  FROM fields
),
revenue AS (
  SELECT hit_id, item_no, product, is_malformed,
    CASE WHEN product IS NULL OR product = '' THEN 0::DECIMAL(38,12)
         WHEN is_malformed THEN NULL
         ELSE TRY_CAST(q AS DECIMAL(18,6)) * TRY_CAST(p AS DECIMAL(18,6)) END AS revenue
  FROM priced
),
value AS (SELECT hit_id, sum(coalesce(revenue, 0)) AS v, count_if(is_malformed) AS bad FROM revenue GROUP BY hit_id),
credit AS (
  SELECT p.hit_id AS purchase_hit_id, s.hit_id AS search_hit_id
  FROM journeys s JOIN journeys p
    ON s.is_search AND p.is_purchase AND s.ip IS NOT NULL AND s.journey_num <> -1
   AND p.ip = s.ip AND p.journey_num = s.journey_num
),
per_journey AS (
  SELECT ip, journey_num, min(t) AS start_time, max(t) AS end_time, count(*) AS hits,
    count_if(coalesce(is_search, false)) AS searches, max(CASE WHEN is_purchase THEN hit_id END) AS purchase_hit_id
  FROM numbered WHERE ip IS NOT NULL GROUP BY ip, journey_num
),
codes AS (
  SELECT n.ip, n.journey_num, n.is_purchase,
    list_transform(string_split(h.event_list, ','), lambda x: trim(x, ws.c)) AS c
  FROM numbered n JOIN hit_log h ON h.hit_id = n.hit_id, ws
  WHERE n.ip IS NOT NULL
),
stages AS (
  SELECT ip, journey_num,
    bool_or(coalesce(list_contains(c, '2'), false)) AS view,
    bool_or(coalesce(list_contains(c, '12'), false)) AS cart,
    bool_or(coalesce(list_contains(c, '11'), false)) AS checkout,
    bool_or(is_purchase) AS purchase
  FROM codes GROUP BY ip, journey_num
),
totals AS (
  SELECT count(*) AS n, count_if(view) AS view, count_if(cart) AS cart, count_if(checkout) AS checkout,
    count_if(purchase) AS purchase FROM stages
)
SELECT stage, journeys, CASE WHEN n > 0 THEN journeys / n ELSE 0.0 END AS share
FROM (SELECT 'view' AS stage, view AS journeys, n FROM totals
      UNION ALL SELECT 'cart', cart, n FROM totals
      UNION ALL SELECT 'checkout', checkout, n FROM totals
      UNION ALL SELECT 'purchase', purchase, n FROM totals)
