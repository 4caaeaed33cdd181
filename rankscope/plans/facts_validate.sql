-- Rows that break a validity rule, with the first rule they break.
SELECT * FROM (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at,
         CASE WHEN impressions < 1 THEN 'impressions'
              WHEN clicks < 0 OR clicks > impressions THEN 'clicks'
              WHEN position IS NULL OR isnan(position) OR position < 1 THEN 'position' END AS reason
  FROM search_facts) t
WHERE reason IS NOT NULL
