-- Change counts per store for every pair of consecutive check dates.
WITH daily AS (
  SELECT * FROM (
    SELECT *, CAST(checked_at AS DATE) AS check_date,
           row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE) ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST, clicks DESC, impressions DESC) AS rn
    FROM rankings) x WHERE rn = 1),
dates AS (SELECT DISTINCT check_date FROM daily),
pairs AS (SELECT * FROM (SELECT lag(check_date) OVER (ORDER BY check_date) AS old_date,
                             check_date AS new_date FROM dates) x WHERE old_date IS NOT NULL),
o AS (SELECT p.old_date, p.new_date, d.* FROM pairs p JOIN daily d ON d.check_date = p.old_date),
n AS (SELECT p.old_date, p.new_date, d.* FROM pairs p JOIN daily d ON d.check_date = p.new_date),
j AS (SELECT coalesce(n.domain, o.domain) AS domain, coalesce(n.old_date, o.old_date) AS old_date,
             coalesce(n.new_date, o.new_date) AS new_date,
             o.position AS op, n.position AS np, o.domain IS NOT NULL AS in_o, n.domain IS NOT NULL AS in_n,
             CAST(o.position AS DECIMAL(12,2)) - CAST(n.position AS DECIMAL(12,2)) AS ch
      FROM o FULL JOIN n ON o.old_date = n.old_date AND o.new_date = n.new_date
        AND o.domain = n.domain AND o.keyword = n.keyword AND o.country = n.country)
SELECT domain, old_date, new_date,
       count(*) FILTER (WHERE in_o AND in_n AND ch >= 1) AS improved,
       count(*) FILTER (WHERE in_o AND in_n AND ch <= -1) AS declined,
       count(*) FILTER (WHERE NOT in_o) AS new,
       count(*) FILTER (WHERE NOT in_n) AS gone
FROM j GROUP BY domain, old_date, new_date
