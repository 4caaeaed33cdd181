-- Daily totals per key across pages and devices.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1 AND keyword IS NOT NULL) x
  WHERE rn = 1)
SELECT domain, keyword, country, day, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(position * impressions) / sum(impressions) AS position, count(DISTINCT page) AS pages
FROM cur GROUP BY domain, keyword, country, day
