-- Keys whose position got worse at each of their last three check dates.
WITH daily AS (
  SELECT * FROM (
    SELECT *, CAST(checked_at AS DATE) AS check_date,
           row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE) ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST, clicks DESC, impressions DESC) AS rn
    FROM rankings) x WHERE rn = 1),
a AS (SELECT *, row_number() OVER (PARTITION BY domain, keyword, country ORDER BY check_date DESC) AS age
      FROM daily),
w AS (SELECT domain, keyword, country,
             max(CASE WHEN age = 1 THEN position END) AS p1,
             max(CASE WHEN age = 2 THEN position END) AS p2,
             max(CASE WHEN age = 3 THEN position END) AS p3,
             max(CASE WHEN age = 4 THEN position END) AS p4,
             max(check_date) AS last_date, count(*) AS n
      FROM a WHERE age <= 4 GROUP BY domain, keyword, country)
SELECT domain, keyword, country, p4 AS start_position, p1 AS end_position,
       CAST(CAST(p1 AS DECIMAL(12,2)) - CAST(p4 AS DECIMAL(12,2)) AS DOUBLE) AS "drop", last_date
FROM w WHERE n = 4 AND p4 < p3 AND p3 < p2 AND p2 < p1
