-- Latest-check keys ranking above position 3 and at most 20.
SELECT substr(domain, 11) AS store, domain, keyword, country, volume, position, impressions, clicks,
       ctr * 100 AS ctr_percent
FROM (SELECT DISTINCT * FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings)) t
WHERE position > 3 AND position <= 20
