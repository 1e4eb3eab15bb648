WITH market_rows AS (
    SELECT coalesce(nullif(lower(trim(contact_type, $spaces)), ''), 'unknown') AS market, * FROM $building_table
)
SELECT market AS role, manager, building_count, total_units, avg_units, violation_total,
    violation_score, revenue_score, density_score, priority_score, tier, rank_no
FROM $market_scores
