-- Clicks of each key in June 2025 next to what its positions usually earn.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position) AS version
    FROM search_facts
    WHERE impressions >= 1 AND clicks BETWEEN 0 AND impressions AND position >= 1 AND NOT isnan(position))
  WHERE version = 1),
curve AS (SELECT least(floor(position), 21) AS place, sum(clicks) / sum(impressions) AS usual FROM cur GROUP BY 1),
scored AS (SELECT cur.*, usual FROM cur JOIN curve ON place = least(floor(position), 21))
SELECT domain, keyword, country, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(position * impressions) / sum(impressions) AS position, sum(usual * impressions) AS expected_clicks,
       CASE WHEN sum(usual * impressions) > 0 THEN sum(clicks) / sum(usual * impressions) END AS achieved
FROM scored WHERE keyword IS NOT NULL AND day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
GROUP BY ALL
