-- Host and registrable domain of every page URL.
WITH src AS (SELECT page_id AS id, url AS url FROM pages),
hosts AS (
  SELECT id,
    CASE WHEN url IS NULL OR url = '' THEN NULL
         ELSE regexp_replace(regexp_replace(regexp_extract(url, '(?s)^.*?://([^/?#]*)', 1), '^.*@', ''), ':[0-9]+$', '')
    END AS host
  FROM src
),
split AS (SELECT id, host, string_split(host, '.') AS labels, string_split(lower(host), '.') AS low FROM hosts),
rules AS (
  SELECT CASE WHEN starts_with(r, '!') THEN substr(r, 2) WHEN starts_with(r, '*.') THEN substr(r, 3) ELSE r END AS pattern,
    NOT starts_with(r, '!') AND NOT starts_with(r, '*.') AS is_rule,
    starts_with(r, '!') AS is_exc, starts_with(r, '*.') AS wild
  FROM (SELECT lower(trim(rule)) AS r FROM suffix_rules)
),
cand AS (
  SELECT s.id, k, len(s.low) AS n, array_to_string(list_slice(s.low, len(s.low) - k + 1, len(s.low)), '.') AS suffix
  FROM split s, range(1, 12) t(k) WHERE s.host IS NOT NULL AND k <= len(s.low)
),
lens AS (
  SELECT c.id,
    max(CASE WHEN r.is_rule THEN c.k END) AS rl,
    max(CASE WHEN r.wild AND c.n > c.k THEN c.k + 1 END) AS wl,
    max(CASE WHEN r.is_exc THEN c.k - 1 END) AS el
  FROM cand c JOIN rules r ON r.pattern = c.suffix GROUP BY c.id
),
decided AS (
  SELECT s.id, s.host, s.labels,
    coalesce(l.el, CASE WHEN l.rl IS NULL THEN l.wl WHEN l.wl IS NULL THEN l.rl ELSE greatest(l.rl, l.wl) END) AS sl
  FROM split s LEFT JOIN lens l ON l.id = s.id
)
SELECT id AS page_id, host,
  CASE WHEN host IS NULL THEN NULL
       WHEN host = '' OR contains(host, '[') OR contains(host, ']') OR list_contains(labels, '')
         OR regexp_full_match(host, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])')
         OR sl IS NULL OR len(labels) <= sl THEN ''
       ELSE array_to_string(list_slice(labels, len(labels) - sl, len(labels)), '.') END AS registrable_domain
FROM decided
