-- Observed CTR by rounded-down position; 21 collects the tail.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1) x
  WHERE rn = 1)
SELECT CAST(CASE WHEN position < 21 THEN floor(position) ELSE 21 END AS INTEGER) AS bucket,
       count(*) AS rows, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(clicks) / sum(impressions) AS ctr
FROM cur GROUP BY 1
