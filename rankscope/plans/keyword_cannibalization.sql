-- Keys whose June 2025 impressions split across two or more pages with at least 10% each.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
    FROM search_facts
    WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL
      AND position >= 1 AND keyword IS NOT NULL
      AND day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30') x
  WHERE rn = 1),
p AS (SELECT domain, keyword, country, page, sum(impressions) AS pi FROM cur
      GROUP BY domain, keyword, country, page),
t AS (SELECT *, sum(pi) OVER (PARTITION BY domain, keyword, country) AS key_impressions FROM p),
s AS (SELECT *, pi / key_impressions AS share FROM t WHERE pi / key_impressions >= 0.1),
r AS (SELECT *, row_number() OVER (PARTITION BY domain, keyword, country ORDER BY pi DESC, page) AS k,
             count(*) OVER (PARTITION BY domain, keyword, country) AS competing_pages FROM s)
SELECT domain, keyword, country, key_impressions, competing_pages,
       max(CASE WHEN k = 1 THEN page END) AS top_page, max(CASE WHEN k = 1 THEN share END) AS top_share,
       max(CASE WHEN k = 2 THEN page END) AS second_page,
       max(CASE WHEN k = 2 THEN share END) AS second_share
FROM r WHERE competing_pages >= 2
GROUP BY domain, keyword, country, key_impressions, competing_pages
