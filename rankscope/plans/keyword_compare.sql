-- Every old row paired with every new row of the same keyword.
WITH o AS (SELECT DISTINCT * FROM rankings WHERE CAST(checked_at AS DATE) = DATE '2025-05-01'),
n AS (SELECT DISTINCT * FROM rankings WHERE CAST(checked_at AS DATE) = DATE '2025-05-05')
SELECT o.keyword, o.position AS old_position, n.position AS new_position,
       CAST(CAST(o.position AS DECIMAL(12,2)) - CAST(n.position AS DECIMAL(12,2)) AS DOUBLE) AS diff,
       CASE WHEN CAST(o.position AS DECIMAL(12,2)) > CAST(n.position AS DECIMAL(12,2)) THEN 'improved'
            WHEN CAST(o.position AS DECIMAL(12,2)) < CAST(n.position AS DECIMAL(12,2)) THEN 'declined'
            ELSE 'unchanged' END AS status
FROM o JOIN n ON o.keyword = n.keyword
