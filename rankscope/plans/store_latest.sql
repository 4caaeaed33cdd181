-- One store's rows in the latest check of the whole table.
SELECT keyword, country, position, clicks, impressions, ctr
FROM (SELECT DISTINCT * FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings)) t WHERE domain = 'sc-domain:velkosklad-domov.example'
