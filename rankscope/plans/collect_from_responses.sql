-- One decoded check result per distinct response.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY response_id) AS rn
                     FROM check_responses) x WHERE rn = 1),
c AS (SELECT *, (error IS NOT NULL OR body IS NULL OR NOT json_valid(body)) AS failed FROM d),
o AS (SELECT *, CASE WHEN failed THEN 'error'
                     WHEN coalesce(json_array_length(json_extract(body, '$.rows')), 0) = 0 THEN 'no_data'
                     ELSE 'ok' END AS outcome FROM c)
SELECT response_id, run_id, account, domain, keyword, country, volume,
       CASE WHEN outcome = 'ok' THEN CAST(json_extract(body, '$.rows[0].position') AS DOUBLE) END AS position,
       CASE WHEN outcome = 'ok' THEN CAST(trunc(CAST(json_extract(body, '$.rows[0].clicks') AS DOUBLE)) AS BIGINT) END AS clicks,
       CASE WHEN outcome = 'ok' THEN CAST(trunc(CAST(json_extract(body, '$.rows[0].impressions') AS DOUBLE)) AS BIGINT) END AS impressions,
       CASE WHEN outcome = 'ok' THEN CAST(json_extract(body, '$.rows[0].ctr') AS DOUBLE) END AS ctr,
       period_start, period_end, date_trunc('second', requested_at) AS checked_at, outcome, error
FROM o
