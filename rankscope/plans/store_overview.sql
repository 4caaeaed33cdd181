-- Per store in the latest check: counts, plain means, extremes and totals.
SELECT substr(domain, 11) AS store, domain, count(*) AS keywords, avg(position) AS avg_position,
       min(position) AS best_position, max(position) AS worst_position,
       sum(impressions) AS total_impressions, sum(clicks) AS total_clicks,
       avg(ctr * 100) AS avg_ctr_percent
FROM (SELECT DISTINCT * FROM rankings WHERE checked_at = (SELECT max(checked_at) FROM rankings)) t GROUP BY domain
