-- Each property's months next to the month before, with the keywords that won and lost most clicks.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position) AS version
    FROM search_facts
    WHERE impressions >= 1 AND clicks BETWEEN 0 AND impressions AND position >= 1 AND NOT isnan(position))
  WHERE version = 1),
months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS month FROM cur),
span AS (SELECT unnest(generate_series((SELECT month FROM months ORDER BY month LIMIT 1 OFFSET 1), (SELECT max(month) FROM months),
                                       INTERVAL 1 MONTH))::DATE AS month),
per AS (SELECT domain, keyword, date_trunc('month', day)::DATE AS month, sum(clicks) AS k, sum(impressions) AS i, sum(position * impressions) AS w
        FROM cur GROUP BY ALL),
totals AS (SELECT domain, month, sum(k) AS k, sum(i) AS i, sum(w) / sum(i) AS p FROM per GROUP BY ALL),
grid AS (SELECT domain, month, (month - INTERVAL 1 MONTH)::DATE AS before FROM (SELECT DISTINCT domain FROM cur), span),
moved AS (SELECT g.domain, g.month, x.keyword, coalesce(a.k, 0) - coalesce(b.k, 0) AS rise
          FROM grid g JOIN (SELECT DISTINCT domain, keyword FROM per WHERE keyword IS NOT NULL) x USING (domain)
          LEFT JOIN per a ON a.domain = g.domain AND a.keyword = x.keyword AND a.month = g.month
          LEFT JOIN per b ON b.domain = g.domain AND b.keyword = x.keyword AND b.month = g.before),
won AS (SELECT * FROM moved WHERE rise > 0 QUALIFY row_number() OVER (PARTITION BY domain, month ORDER BY rise DESC, keyword) = 1),
lost AS (SELECT * FROM moved WHERE rise < 0 QUALIFY row_number() OVER (PARTITION BY domain, month ORDER BY rise, keyword) = 1)
SELECT g.domain, g.month, coalesce(a.k, 0)::BIGINT AS clicks, coalesce(b.k, 0)::BIGINT AS previous_clicks,
       coalesce(a.i, 0)::BIGINT AS impressions, coalesce(b.i, 0)::BIGINT AS previous_impressions, a.p AS position, b.p AS previous_position,
       won.keyword AS winner, won.rise::BIGINT AS won, lost.keyword AS loser, -lost.rise::BIGINT AS lost
FROM grid g LEFT JOIN totals a ON a.domain = g.domain AND a.month = g.month
LEFT JOIN totals b ON b.domain = g.domain AND b.month = g.before
LEFT JOIN won ON won.domain = g.domain AND won.month = g.month LEFT JOIN lost ON lost.domain = g.domain AND lost.month = g.month
