-- Old rows whose keyword is absent from the new check.
WITH o AS (SELECT DISTINCT * FROM rankings WHERE CAST(checked_at AS DATE) = DATE '2025-05-01'),
n AS (SELECT DISTINCT * FROM rankings WHERE CAST(checked_at AS DATE) = DATE '2025-05-05')
SELECT keyword, position FROM o WHERE keyword NOT IN (SELECT keyword FROM n)
