-- Failed checks per run, account and store with the most common error.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn
                     FROM check_responses) x WHERE rn = 1),
c AS (SELECT *, (error IS NOT NULL OR body IS NULL OR NOT json_valid(body)) AS failed FROM d),
o AS (SELECT *, CASE WHEN failed THEN 'error'
                     WHEN coalesce(json_array_length(json_extract(body, '$.rows')), 0) = 0 THEN 'no_data'
                     ELSE 'ok' END AS outcome FROM c),
g AS (SELECT run_id, account, domain, count(*) AS checks, count(*) FILTER (WHERE failed) AS failed
      FROM c GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE failed) > 0),
e AS (SELECT run_id, account, domain, error, count(*) AS n FROM c
      WHERE failed AND error IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, account, domain
                                                  ORDER BY n DESC, error ASC) AS rk FROM e) x
      WHERE rk = 1)
SELECT g.run_id, g.account, g.domain, g.checks, g.failed, g.failed = g.checks AS all_failed,
       t.error AS top_error
FROM g LEFT JOIN t USING (run_id, account, domain)
