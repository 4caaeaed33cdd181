-- Each property's change in clicks between two four-week periods, split into causes.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position) AS version
    FROM search_facts
    WHERE impressions >= 1 AND clicks BETWEEN 0 AND impressions AND position >= 1 AND NOT isnan(position))
  WHERE version = 1),
curve AS (SELECT least(floor(position), 21) AS place, sum(clicks) / sum(impressions) AS usual FROM cur GROUP BY 1),
scored AS (SELECT cur.*, usual FROM cur JOIN curve ON place = least(floor(position), 21)),
per AS (SELECT domain, keyword, country, day >= DATE '2025-06-30' AS later, sum(impressions) AS i, sum(clicks) AS k,
               sum(clicks) / sum(impressions) AS c, sum(usual * impressions) / sum(impressions) AS e
        FROM scored WHERE day BETWEEN DATE '2025-06-02' AND DATE '2025-07-27' GROUP BY ALL),
paired AS (SELECT coalesce(a.domain, b.domain) AS domain, a.i AS ia, b.i AS ib, a.k AS ka, b.k AS kb, a.c AS ca, b.c AS cb, a.e AS ea, b.e AS eb
         FROM (SELECT * FROM per WHERE NOT later) a FULL JOIN (SELECT * FROM per WHERE later) b
         ON a.domain = b.domain AND a.keyword IS NOT DISTINCT FROM b.keyword AND a.country = b.country),
parts AS (SELECT domain, coalesce(sum(ka), 0)::BIGINT AS clicks_a, coalesce(sum(kb), 0)::BIGINT AS clicks_b,
                 coalesce(sum((ib - ia) * (ca + cb) / 2), 0) AS demand, coalesce(sum((eb - ea) * (ia + ib) / 2), 0) AS ranking,
                 coalesce(sum(kb) FILTER (ia IS NULL), 0)::BIGINT AS gained, coalesce(sum(ka) FILTER (ib IS NULL), 0)::BIGINT AS lost
          FROM paired GROUP BY domain)
SELECT domain, clicks_a, clicks_b, demand, ranking, clicks_b - clicks_a - demand - ranking - gained + lost AS appeal, gained, lost
FROM parts
