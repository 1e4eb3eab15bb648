WITH merged AS (SELECT * FROM $merge_contact_updates), earlier AS (SELECT * FROM $report_scores),
later AS (WITH contacts AS (SELECT * FROM merged) SELECT * FROM $report_scores)
SELECT manager, CASE WHEN o.tier IS NULL THEN 'entered' WHEN n.tier IS NULL THEN 'left' ELSE 'changed' END AS movement,
    o.building_count AS old_buildings, n.building_count AS new_buildings,
    o.priority_score AS old_score, n.priority_score AS new_score, o.tier AS old_tier, n.tier AS new_tier
FROM earlier o FULL JOIN later n USING (manager)
WHERE o.building_count IS DISTINCT FROM n.building_count OR o.priority_score IS DISTINCT FROM n.priority_score
