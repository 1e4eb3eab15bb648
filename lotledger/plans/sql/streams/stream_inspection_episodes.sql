WITH steps AS (
    SELECT bbl, inspected_on, violationid,
        inspected_on - lag(inspected_on) OVER (PARTITION BY bbl ORDER BY inspected_on) AS gap
    FROM $prepare_violations WHERE inspected_on IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY bbl ORDER BY inspected_on) AS episode FROM steps
)
SELECT bbl, min(inspected_on) AS first_day, max(inspected_on) AS last_day,
    count(DISTINCT inspected_on) AS inspection_days, count(DISTINCT violationid) AS violation_count
FROM numbered
GROUP BY bbl, episode
