WITH graded AS (
    SELECT manager, violation_class,
        CASE WHEN violation_status = 'CLOSED' AND status_on >= inspected_on THEN status_on - inspected_on END AS days
    FROM $manager_lots JOIN $current_violations USING (bbl)
    WHERE list_contains(roles, 'agent') AND violation_class IN ('A', 'B', 'C')
)
SELECT manager, violation_class, count(*) AS violation_count, count(days) AS timed_count,
    quantile_cont(days::DOUBLE, 0.5) AS median_days, quantile_cont(days::DOUBLE, 0.9) AS p90_days
FROM graded
GROUP BY ALL
