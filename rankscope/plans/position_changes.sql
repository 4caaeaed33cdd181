-- The newest observation of every key with the position seen before it.
SELECT substr(domain, 11) AS store, domain, keyword, country, position AS current, before AS previous, CAST(moved AS DOUBLE) AS delta,
       CASE sign(moved) WHEN 1 THEN '↑ ' || CAST(moved AS DECIMAL(12, 1)) WHEN -1 THEN '↓ ' || CAST(-moved AS DECIMAL(12, 1))
                        WHEN 0 THEN '→ 0' ELSE 'NEW' END AS change,
       CAST(checked_at AS DATE) AS date
FROM (SELECT *, lead(position) OVER newest AS before, row_number() OVER newest AS age,
             CAST(lead(position) OVER newest AS DECIMAL(12, 2)) - CAST(position AS DECIMAL(12, 2)) AS moved
      FROM (SELECT DISTINCT * FROM rankings)
      WINDOW newest AS (PARTITION BY domain, keyword, country
                        ORDER BY checked_at DESC, position, volume DESC NULLS LAST, clicks DESC, impressions DESC))
WHERE age = 1
