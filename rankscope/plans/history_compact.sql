-- One row per key and check date: the day's last check, with the count of distinct rows.
WITH d AS (SELECT DISTINCT * FROM rankings),
r AS (SELECT *, CAST(checked_at AS DATE) AS check_date,
             count(*) OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE)) AS checks,
             row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE)
                                ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST,
                                         clicks DESC, impressions DESC, ctr DESC,
                                         period_start ASC NULLS LAST, period_end ASC NULLS LAST) AS rn
      FROM d)
SELECT domain, keyword, country, check_date, volume, position, clicks, impressions, ctr,
       period_start, period_end, checked_at, checks
FROM r WHERE rn = 1
