-- Per key: the page with most impressions in June 2025 and its share.
WITH cur AS (
  SELECT day, domain, page, keyword, country, device, impressions, clicks, position, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                     ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position ASC) AS rn
        FROM search_facts WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL AND position >= 1 AND keyword IS NOT NULL AND day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30') x
  WHERE rn = 1),
p AS (SELECT domain, keyword, country, page, sum(impressions) AS page_impressions
      FROM cur GROUP BY domain, keyword, country, page),
r AS (SELECT *, row_number() OVER (PARTITION BY domain, keyword, country
                                   ORDER BY page_impressions DESC, page ASC) AS rn,
             sum(page_impressions) OVER (PARTITION BY domain, keyword, country) AS key_impressions,
             count(*) OVER (PARTITION BY domain, keyword, country) AS pages
      FROM p)
SELECT domain, keyword, country, page, page_impressions, key_impressions,
       page_impressions / key_impressions AS share, pages
FROM r WHERE rn = 1
