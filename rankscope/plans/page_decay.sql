-- Landing pages whose clicks fall from May to August 2025, month by month, with the keyword that lost most.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position) AS version
    FROM search_facts
    WHERE impressions >= 1 AND clicks BETWEEN 0 AND impressions AND position >= 1 AND NOT isnan(position))
  WHERE version = 1),
per AS (SELECT domain, regexp_extract(page, '^[^?#]*') AS page, keyword, month(day) AS m, clicks
        FROM cur WHERE day BETWEEN DATE '2025-05-01' AND DATE '2025-08-31'),
pages AS (SELECT domain, page, coalesce(sum(clicks) FILTER (m = 5), 0)::BIGINT AS clicks_may, coalesce(sum(clicks) FILTER (m = 6), 0)::BIGINT AS clicks_jun,
                 coalesce(sum(clicks) FILTER (m = 7), 0)::BIGINT AS clicks_jul, coalesce(sum(clicks) FILTER (m = 8), 0)::BIGINT AS clicks_aug
          FROM per GROUP BY ALL),
losses AS (SELECT domain, page, keyword, (coalesce(sum(clicks) FILTER (m = 5), 0) - coalesce(sum(clicks) FILTER (m = 8), 0))::BIGINT AS loss
           FROM per WHERE keyword IS NOT NULL GROUP BY ALL),
worst AS (SELECT * FROM losses WHERE loss > 0 QUALIFY row_number() OVER (PARTITION BY domain, page ORDER BY loss DESC, keyword) = 1)
SELECT pages.*, keyword AS lost_keyword, loss AS lost_clicks
FROM pages LEFT JOIN worst USING (domain, page)
WHERE clicks_may > clicks_jun AND clicks_jun > clicks_jul AND clicks_jul > clicks_aug
