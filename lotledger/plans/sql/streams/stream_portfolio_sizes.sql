WITH merged AS (SELECT * FROM $merge_contact_updates)
SELECT manager, count(*) AS lots, count(*) FILTER (is_target) AS target_lots,
    coalesce(sum(unitsres) FILTER (is_target), 0) AS target_units
FROM (WITH contacts AS (SELECT * FROM merged) SELECT * FROM $manager_lots)
GROUP BY manager
