WITH held AS (SELECT * FROM $manager_lots WHERE is_target), sizes AS (
    SELECT manager, count(*) AS lots, sum(unitsres) AS units FROM held GROUP BY manager
), backlog AS (
    SELECT * FROM held JOIN $current_violations USING (bbl) WHERE violation_status = 'OPEN'
)
SELECT manager, lots, units,
    count(*) FILTER (violation_class = 'A') AS open_a,
    count(*) FILTER (violation_class = 'B') AS open_b,
    count(*) FILTER (violation_class = 'C') AS open_c,
    count(violationid) - open_a - open_b - open_c AS open_other,
    min(inspected_on) AS oldest_open_on, 100 * count(violationid) / units AS open_per_100_units
FROM sizes LEFT JOIN backlog USING (manager)
GROUP BY manager, lots, units
