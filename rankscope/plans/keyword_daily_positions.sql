-- Daily positions of one exact domain and keyword, one row per observation.
SELECT CAST(checked_at AS DATE) AS date, keyword, country, position, impressions
FROM (SELECT DISTINCT * FROM rankings
      WHERE domain = 'sc-domain:velkosklad-domov.example' AND keyword = 'drevená polica') t
