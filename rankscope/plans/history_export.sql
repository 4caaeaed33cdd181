-- The whole history in export layout: ten columns, repeats kept.
SELECT domain, keyword, country, position, clicks, impressions, ctr, period_start, period_end,
       checked_at
FROM rankings
