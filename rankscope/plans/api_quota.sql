-- Request use per project and day from 2025-08-25 on, against a limit of 1200.
SELECT usage_date, project, sum(api_calls) AS calls, sum(successful_calls) AS success,
       sum(failed_calls) AS failed, 100.0 * sum(api_calls) / 1200 AS quota_used_percent,
       1200 - sum(api_calls) AS remaining
FROM (SELECT DISTINCT * FROM api_usage WHERE usage_date >= DATE '2025-08-25') u
GROUP BY usage_date, project
