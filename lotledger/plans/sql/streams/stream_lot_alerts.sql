WITH severe AS (
    SELECT bbl, zipcode, inspected_on, violationid
    FROM $prepare_violations JOIN $current_lots USING (bbl)
    WHERE is_target AND upper(trim(violation_class, $spaces)) = 'C'
)
SELECT bbl, alert_on, zipcode, count(DISTINCT violationid) AS severe_count
FROM severe JOIN (SELECT DISTINCT bbl, inspected_on AS alert_on FROM severe) USING (bbl)
WHERE inspected_on BETWEEN alert_on - 29 AND alert_on
GROUP BY ALL
HAVING severe_count >= 3
