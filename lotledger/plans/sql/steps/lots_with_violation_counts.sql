SELECT row_no, bbl, count(violationid) AS violation_count
FROM $prepare_lots LEFT JOIN $prepare_violations USING (bbl)
GROUP BY ALL
