-- Per property and month: traffic reported without a query.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1) x
  WHERE rn = 1)
SELECT domain, CAST(date_trunc('month', day) AS DATE) AS month, sum(impressions) AS impressions,
       sum(clicks) AS clicks,
       coalesce(sum(impressions) FILTER (WHERE keyword IS NULL), 0) AS anonymized_impressions,
       coalesce(sum(clicks) FILTER (WHERE keyword IS NULL), 0) AS anonymized_clicks,
       coalesce(sum(impressions) FILTER (WHERE keyword IS NULL), 0) / sum(impressions) AS anonymized_share
FROM cur GROUP BY 1, 2
