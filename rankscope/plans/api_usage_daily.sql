-- Requests per day derived from the stored responses.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn
                     FROM check_responses) x WHERE rn = 1),
c AS (SELECT *, (error IS NOT NULL OR body IS NULL OR NOT json_valid(body)) AS failed FROM d),
o AS (SELECT *, CASE WHEN failed THEN 'error'
                     WHEN coalesce(json_array_length(json_extract(body, '$.rows')), 0) = 0 THEN 'no_data'
                     ELSE 'ok' END AS outcome FROM c)
SELECT CAST(requested_at AS DATE) AS usage_date, count(*) AS api_calls,
       count(*) FILTER (WHERE NOT failed) AS successful_calls,
       count(*) FILTER (WHERE failed) AS failed_calls
FROM c GROUP BY 1
