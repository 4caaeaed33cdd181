-- The store overview for every check date.
WITH daily AS (
  SELECT * FROM (
    SELECT *, CAST(checked_at AS DATE) AS check_date,
           row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE) ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST, clicks DESC, impressions DESC) AS rn
    FROM rankings) x WHERE rn = 1)
SELECT substr(domain, 11) AS store, domain, check_date, count(*) AS keywords,
       avg(position) AS avg_position, min(position) AS best_position,
       max(position) AS worst_position, sum(impressions) AS total_impressions,
       sum(clicks) AS total_clicks, avg(ctr * 100) AS avg_ctr_percent
FROM daily GROUP BY domain, check_date
