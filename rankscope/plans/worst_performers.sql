-- Rows of the latest check placed strictly below position 10.
SELECT substr(domain, 11) AS store, domain, keyword, country, position, impressions, clicks
FROM (SELECT DISTINCT * FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings)) t WHERE position > 10
