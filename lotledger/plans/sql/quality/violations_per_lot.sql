SELECT bbl, count(*) AS violation_count, count(DISTINCT violationid) AS distinct_violations
FROM $prepare_violations
GROUP BY bbl
