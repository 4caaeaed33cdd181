-- Newest twenty observations of keywords containing 'polica' (A-Z fold only).
SELECT CAST(checked_at AS DATE) AS date, substr(domain, 11) AS store, position, impressions,
       clicks, ctr * 100 AS ctr_percent
FROM (SELECT DISTINCT * FROM rankings
      WHERE translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            LIKE '%polica%') t
ORDER BY checked_at DESC, domain, keyword, country, position ASC, impressions DESC, clicks DESC
LIMIT 20
