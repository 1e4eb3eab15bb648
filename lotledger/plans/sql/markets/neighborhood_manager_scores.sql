WITH market_rows AS (
    SELECT z.neighborhood_id AS market, m.*
    FROM $matched_rows m JOIN $target_zip_union z USING (zipcode)
    WHERE unitsres BETWEEN 25 AND 120
)
SELECT neighborhood_id, neighborhood, manager, building_count, total_units, avg_units, violation_total,
    violation_score, revenue_score, density_score, priority_score, tier, rank_no
FROM $market_scores JOIN neighborhoods ON neighborhood_id = market
