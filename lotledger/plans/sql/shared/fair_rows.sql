-- The target lots of each named manager, once, with their distinct violations.
SELECT m.manager, m.bbl, m.zipcode, m.unitsres, m.mixed_use_flag,
    coalesce(v.distinct_violations, 0) AS violation_count
FROM $manager_lots m LEFT JOIN $violations_per_lot v USING (bbl)
WHERE m.is_target
