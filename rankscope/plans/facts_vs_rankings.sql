-- Each distinct ranking row with a period, next to the facts of its key and period.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
    FROM search_facts
    WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL
      AND position >= 1) x
  WHERE rn = 1),
r AS (SELECT DISTINCT * FROM rankings WHERE period_start IS NOT NULL AND period_end IS NOT NULL)
SELECT r.domain, r.keyword, r.country, r.checked_at, r.position AS rank_position,
       sum(f.position * f.impressions) / sum(f.impressions) AS facts_position,
       r.clicks AS rank_clicks, coalesce(sum(f.clicks), 0) AS facts_clicks,
       r.impressions AS rank_impressions, coalesce(sum(f.impressions), 0) AS facts_impressions
FROM r LEFT JOIN cur f ON f.domain = r.domain AND f.keyword = r.keyword AND f.country = r.country
  AND f.day BETWEEN r.period_start AND r.period_end
GROUP BY r.domain, r.keyword, r.country, r.volume, r.position, r.clicks, r.impressions, r.ctr,
         r.period_start, r.period_end, r.checked_at
