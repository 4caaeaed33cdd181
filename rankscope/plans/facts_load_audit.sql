-- Per load date: rows, distinct rows, revisions, late rows and invalid rows.
WITH d AS (SELECT DISTINCT * FROM search_facts),
k AS (SELECT *, min(loaded_at) OVER (PARTITION BY day, domain, page, keyword, country, device) AS first_load
      FROM d),
a AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS distinct_rows,
             count(*) FILTER (WHERE loaded_at > first_load) AS revisions,
             count(*) FILTER (WHERE CAST(loaded_at AS DATE) - day > 3) AS late,
             count(*) FILTER (WHERE NOT coalesce(impressions >= 1 AND clicks >= 0
                                                AND clicks <= impressions AND position IS NOT NULL
                                                AND position >= 1, false)) AS invalid
      FROM k GROUP BY 1),
r AS (SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS rows FROM search_facts GROUP BY 1)
SELECT r.load_date, r.rows, a.distinct_rows, a.revisions, a.late, a.invalid
FROM r JOIN a USING (load_date)
