-- Weeks in which another page draws most impressions of a key than in its last week with a leading page.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position) AS version
    FROM search_facts
    WHERE impressions >= 1 AND clicks BETWEEN 0 AND impressions AND position >= 1 AND NOT isnan(position))
  WHERE version = 1),
per AS (SELECT domain, keyword, country, date_trunc('week', day)::DATE AS week, regexp_extract(page, '^[^?#]*') AS page,
               sum(impressions) AS i, sum(clicks) AS k, sum(position * impressions) AS w
        FROM cur WHERE keyword IS NOT NULL GROUP BY ALL),
led AS (SELECT *, sum(i) OVER g AS all_i, sum(k) OVER g AS all_k, sum(w) OVER g AS all_w FROM per
        WINDOW g AS (PARTITION BY domain, keyword, country, week)),
moves AS (SELECT domain, keyword, country, week, lag(week) OVER o AS previous_week, page, lag(page) OVER o AS previous_page,
                 all_w / all_i AS position, lag(all_w / all_i) OVER o AS previous_position,
                 all_k::BIGINT AS clicks, lag(all_k::BIGINT) OVER o AS previous_clicks
          FROM led WHERE 2 * i > all_i WINDOW o AS (PARTITION BY domain, keyword, country ORDER BY week))
SELECT * FROM moves WHERE page <> previous_page
