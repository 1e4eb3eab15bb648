WITH market_rows AS (SELECT 0 AS market, * FROM $building_table)
SELECT * FROM $market_scores
