-- All rows of the latest check with store label, CTR in percent and date.
SELECT substr(domain, 11) AS store, domain, keyword, country, position, impressions, clicks,
       ctr * 100 AS ctr_percent, CAST(checked_at AS DATE) AS date
FROM (SELECT DISTINCT * FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings)) t
