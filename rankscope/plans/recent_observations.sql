-- The ten newest observations.
SELECT domain, keyword, position, impressions, checked_at
FROM (SELECT DISTINCT * FROM rankings) t
ORDER BY checked_at DESC, domain, keyword, country, position ASC, impressions DESC
LIMIT 10
