-- First delivery of every distinct hit.
SELECT * FROM hit_log
QUALIFY row_number() OVER (
  PARTITION BY hit_time_gmt, date_time, user_agent, ip, event_list, geo_city, geo_region, geo_country,
               pagename, page_url, product_list, referrer
  ORDER BY hit_id) = 1
