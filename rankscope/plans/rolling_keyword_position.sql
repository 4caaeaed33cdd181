-- Trailing seven-day totals per key for every day with data.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1 AND keyword IS NOT NULL) x
  WHERE rn = 1),
d AS (SELECT domain, keyword, country, day, sum(impressions) AS imp, sum(clicks) AS clk,
             sum(position * impressions) AS wpos
      FROM cur GROUP BY domain, keyword, country, day)
SELECT a.domain, a.keyword, a.country, a.day, sum(b.imp) AS impressions_7d,
       sum(b.clk) AS clicks_7d, sum(b.wpos) / sum(b.imp) AS position_7d, count(*) AS days_7d
FROM d a JOIN d b ON a.domain = b.domain AND a.keyword = b.keyword AND a.country = b.country
  AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.domain, a.keyword, a.country, a.day
