-- Pair counts by direction, plus new and lost rows, for the keyword-alone comparison.
WITH o AS (SELECT DISTINCT * FROM rankings WHERE CAST(checked_at AS DATE) = DATE '2025-05-01'),
n AS (SELECT DISTINCT * FROM rankings WHERE CAST(checked_at AS DATE) = DATE '2025-05-05'),
p AS (SELECT CAST(o.position AS DECIMAL(12,2)) - CAST(n.position AS DECIMAL(12,2)) AS d
      FROM o JOIN n ON o.keyword = n.keyword)
SELECT (SELECT count(*) FROM p WHERE d > 0) AS improved,
       (SELECT count(*) FROM p WHERE d < 0) AS declined,
       (SELECT count(*) FROM p WHERE d = 0) AS unchanged,
       (SELECT count(*) FROM n WHERE keyword NOT IN (SELECT keyword FROM o)) AS new,
       (SELECT count(*) FROM o WHERE keyword NOT IN (SELECT keyword FROM n)) AS lost
