-- Per collector run: counts by outcome.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn
                     FROM check_responses) x WHERE rn = 1),
c AS (SELECT *, (error IS NOT NULL OR body IS NULL OR NOT json_valid(body)) AS failed FROM d),
o AS (SELECT *, CASE WHEN failed THEN 'error'
                     WHEN coalesce(json_array_length(json_extract(body, '$.rows')), 0) = 0 THEN 'no_data'
                     ELSE 'ok' END AS outcome FROM c)
SELECT run_id, CAST(min(requested_at) AS DATE) AS run_date,
       count(*) FILTER (WHERE outcome = 'ok') AS with_data,
       count(*) FILTER (WHERE outcome = 'no_data') AS no_data,
       count(*) FILTER (WHERE outcome = 'error') AS errors, count(*) AS total
FROM o GROUP BY run_id
