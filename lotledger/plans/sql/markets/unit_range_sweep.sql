WITH ranges AS (
    SELECT *, [unit_min, unit_max] AS market
    FROM (SELECT *, unnest([80, 120, 200]) AS unit_max FROM (SELECT unnest([10, 25, 40]) AS unit_min))
), market_rows AS (
    SELECT * FROM $matched_rows JOIN ranges ON unitsres BETWEEN unit_min AND unit_max WHERE neighborhood IS NOT NULL
), sizes AS (
    SELECT ranges.*, count(bbl) AS building_rows, count(DISTINCT bbl) AS lots
    FROM ranges LEFT JOIN market_rows USING (market)
    GROUP BY ALL
)
SELECT unit_min, unit_max, building_rows, lots, count(manager) AS managers, coalesce(max(cutoff), 0) AS cutoff,
    count(*) FILTER (tier = 'A') AS tier_a, count(*) FILTER (tier = 'B') AS tier_b,
    count(*) FILTER (tier = 'C') AS tier_c
FROM sizes LEFT JOIN $market_scores USING (market)
GROUP BY ALL
