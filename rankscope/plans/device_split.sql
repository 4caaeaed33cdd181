-- Per property and device: totals, weighted position and impression share.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1) x
  WHERE rn = 1),
g AS (SELECT domain, device, sum(impressions) AS impressions, sum(clicks) AS clicks,
             sum(position * impressions) / sum(impressions) AS position
      FROM cur GROUP BY domain, device)
SELECT domain, device, impressions, clicks, position,
       impressions / sum(impressions) OVER (PARTITION BY domain) AS impression_share
FROM g
