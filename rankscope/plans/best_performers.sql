-- The ten best-placed rows of the latest check.
SELECT substr(domain, 11) AS store, domain, keyword, country, position, impressions, clicks,
       ctr * 100 AS ctr_percent
FROM (SELECT DISTINCT * FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings)) t
ORDER BY position ASC, domain, keyword, country, impressions DESC, clicks DESC
LIMIT 10
