-- Share of each day's final impressions known three days after the day.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1) x
  WHERE rn = 1),
early AS (
  SELECT day, impressions FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
    FROM search_facts
    WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1 AND loaded_at < CAST(day + INTERVAL 4 DAY AS TIMESTAMP)) x
  WHERE rn = 1),
f AS (SELECT day, sum(impressions) AS final_impressions FROM cur GROUP BY day),
e AS (SELECT day, sum(impressions) AS impressions_at_lag3 FROM early GROUP BY day)
SELECT f.day, f.final_impressions, coalesce(e.impressions_at_lag3, 0) AS impressions_at_lag3,
       coalesce(e.impressions_at_lag3, 0) / f.final_impressions AS share
FROM f LEFT JOIN e USING (day)
