-- Failing and total rows per validation check; the span is March 2026 (UTC).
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
raw AS (
  SELECT h.*, row_number() OVER (
    PARTITION BY h.hit_time_gmt, h.date_time, h.user_agent, h.ip, h.event_list, h.geo_city, h.geo_region,
                 h.geo_country, h.pagename, h.page_url, h.product_list, h.referrer ORDER BY h.hit_id) AS copy_no
  FROM hit_log h
),
flags AS (
  SELECT r.hit_id, r.source_file,
    x.t IS NULL AS time_unreadable,
    x.t IS NOT NULL AND (x.t < 1772323200 OR x.t >= 1775001600) AS time_out_of_span,
    r.ip IS NULL OR r.ip = '' AS ip_missing,
    NOT (r.event_list IS NULL OR r.event_list = '' OR regexp_full_match(r.event_list, '[0-9]+(,[0-9]+)*')) AS event_list_unreadable,
    x.is_purchase AND EXISTS (SELECT 1 FROM revenue v WHERE v.hit_id = r.hit_id AND v.is_malformed) AS purchase_item_malformed,
    r.copy_no > 1 AS repeated_hit
  FROM raw r JOIN hits x ON x.hit_id = r.hit_id
),
failed AS (
  SELECT hit_id, source_file, unnest(list_filter([
    CASE WHEN time_unreadable THEN 'time_unreadable' END,
    CASE WHEN time_out_of_span THEN 'time_out_of_span' END,
    CASE WHEN ip_missing THEN 'ip_missing' END,
    CASE WHEN event_list_unreadable THEN 'event_list_unreadable' END,
    CASE WHEN purchase_item_malformed THEN 'purchase_item_malformed' END,
    CASE WHEN repeated_hit THEN 'repeated_hit' END], lambda c: c IS NOT NULL)) AS check_name
  FROM flags
),
names AS (SELECT unnest(['time_unreadable', 'time_out_of_span', 'ip_missing', 'event_list_unreadable',
                         'purchase_item_malformed', 'repeated_hit']) AS check_name)
SELECT n.check_name, count(f.hit_id) AS failing_rows, (SELECT count(*) FROM hit_log) AS total_rows
FROM names n LEFT JOIN failed f ON f.check_name = n.check_name
GROUP BY n.check_name
