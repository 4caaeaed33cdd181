-- Every observation of one exact domain and keyword.
SELECT keyword, country, position, impressions, checked_at
FROM (SELECT DISTINCT * FROM rankings
      WHERE domain = 'sc-domain:velkosklad-domov.example' AND keyword = 'drevená polica') t
