-- Per store and check date: keys in the top three and top ten, by count and by volume.
WITH daily AS (
  SELECT * FROM (
    SELECT *, CAST(checked_at AS DATE) AS check_date,
           row_number() OVER (PARTITION BY domain, keyword, country, CAST(checked_at AS DATE) ORDER BY checked_at DESC, position ASC, volume DESC NULLS LAST, clicks DESC, impressions DESC) AS rn
    FROM rankings) x WHERE rn = 1)
SELECT domain, check_date, count(*) AS keys,
       count(*) FILTER (WHERE position <= 3) AS top3,
       count(*) FILTER (WHERE position <= 10) AS top10,
       (count(*) FILTER (WHERE position <= 10)) / count(*) AS share_top10,
       CASE WHEN sum(coalesce(volume, 0)) = 0 THEN NULL
            ELSE sum(CASE WHEN position <= 10 THEN coalesce(volume, 0) ELSE 0 END)
                 / sum(coalesce(volume, 0)) END AS volume_share_top10
FROM daily GROUP BY domain, check_date
