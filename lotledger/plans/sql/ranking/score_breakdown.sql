WITH rules AS (
    SELECT manager, priority_score,
        unnest(['buildings', 'units', 'violations', 'size', 'mixed_use', 'density']) AS rule_name,
        unnest([building_count, total_units, rate, avg_units, mixed_use_count, zip_buildings]) AS measure,
        unnest([5, 300, cutoff, 40, 1, 3]) AS threshold,
        unnest([15, 15, if(cutoff > 0, 25, 0), if(avg_units <= 100, 15, 0), 10, 20]) AS full_points
    FROM $report_scores
)
SELECT manager, rule_name, measure, threshold, if(measure >= threshold, full_points, 0) AS points,
    CASE WHEN priority_score - points >= 75 THEN 'A' WHEN priority_score - points >= 50 THEN 'B' ELSE 'C' END
        AS tier_without
FROM rules
