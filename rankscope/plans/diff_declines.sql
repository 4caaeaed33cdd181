-- Keys that declined by at least one position.
WITH side AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE) ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST, clicks DESC, impressions DESC) AS rn
    FROM rankings WHERE (CAST(checked_at AS DATE) = DATE '2025-05-01' OR CAST(checked_at AS DATE) = DATE '2025-05-05') ) x WHERE rn = 1),
o AS (SELECT * FROM side WHERE CAST(checked_at AS DATE) = DATE '2025-05-01'),
n AS (SELECT * FROM side WHERE CAST(checked_at AS DATE) = DATE '2025-05-05'),
j AS (
  SELECT coalesce(n.domain, o.domain) AS domain, coalesce(n.keyword, o.keyword) AS keyword,
         coalesce(n.country, o.country) AS country,
         o.checked_at IS NOT NULL AS in_o, n.checked_at IS NOT NULL AS in_n,
         CASE WHEN n.checked_at IS NOT NULL THEN n.volume ELSE o.volume END AS volume,
         o.position AS old_position, n.position AS new_position,
         CAST(o.position AS DECIMAL(12,2)) - CAST(n.position AS DECIMAL(12,2)) AS ch,
         CASE WHEN n.checked_at IS NOT NULL THEN n.clicks ELSE o.clicks END AS clicks,
         CASE WHEN n.checked_at IS NOT NULL THEN n.impressions ELSE o.impressions END AS impressions,
         o.checked_at AS old_checked_at, n.checked_at AS new_checked_at
  FROM o FULL JOIN n ON o.domain = n.domain AND o.keyword = n.keyword AND o.country = n.country),
c AS (
  SELECT *, CASE WHEN NOT in_n THEN 'gone' WHEN NOT in_o THEN 'new'
                 WHEN ch > 0 THEN 'improved' WHEN ch < 0 THEN 'declined' ELSE 'unchanged' END AS status
  FROM j)
SELECT domain, keyword, country, volume, old_position, new_position, CAST(ch AS DOUBLE) AS change,
       clicks, impressions
FROM c WHERE status = 'declined' AND ch <= -1
