-- Per key over 2025-06-20..2025-06-27.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1 AND keyword IS NOT NULL AND day BETWEEN DATE '2025-06-20' AND DATE '2025-06-27') x
  WHERE rn = 1)
SELECT domain, keyword, country, sum(clicks) AS clicks, sum(impressions) AS impressions,
       sum(position * impressions) / sum(impressions) AS position,
       sum(clicks) / sum(impressions) AS ctr
FROM cur GROUP BY domain, keyword, country
