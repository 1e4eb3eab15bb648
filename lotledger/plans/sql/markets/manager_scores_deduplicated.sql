WITH market_rows AS (SELECT 0 AS market, manager AS managing_agent, * FROM $fair_rows)
SELECT manager, building_count, total_units, avg_units, violation_total,
    violation_score, revenue_score, density_score, priority_score, tier, reported_score
FROM $market_scores fair
LEFT JOIN (SELECT manager, priority_score AS reported_score FROM $report_scores) USING (manager)
