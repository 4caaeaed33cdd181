-- Per key: number of check dates, mean, population spread, best and worst position.
WITH daily AS (
  SELECT * FROM (
    SELECT *, CAST(checked_at AS DATE) AS check_date,
           row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE) ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST, clicks DESC, impressions DESC) AS rn
    FROM rankings) x WHERE rn = 1)
SELECT domain, keyword, country, count(*) AS checks, avg(position) AS mean_position,
       stddev_pop(position) AS stddev_position, min(position) AS best_position,
       max(position) AS worst_position, min(check_date) AS first_date, max(check_date) AS last_date
FROM daily GROUP BY domain, keyword, country HAVING count(*) >= 3
