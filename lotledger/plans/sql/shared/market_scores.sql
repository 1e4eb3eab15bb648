-- Measures, scores and ranks per market and manager, for the building rows in market_rows.
WITH spread AS (
    SELECT *, count(DISTINCT bbl) OVER (PARTITION BY market, managing_agent, zipcode) AS in_zip FROM market_rows
), managers AS (
    SELECT market, manager, count(DISTINCT bbl) AS building_count, sum(unitsres) AS total_units,
        round_even(sum(unitsres) / count(*) * 10, 0) / 10 AS avg_units,
        sum(violation_count)::BIGINT AS violation_total,
        count(*) FILTER (mixed_use_flag) AS mixed_use_count, max(in_zip) AS zip_buildings
    FROM spread GROUP BY ALL
), rated AS (
    SELECT *, violation_total / building_count AS rate,
        quantile_cont(violation_total / building_count, 0.75) OVER (PARTITION BY market) AS cutoff
    FROM managers
), parts AS (
    SELECT *, if(cutoff > 0 AND rate >= cutoff, 25, 0) AS violation_score,
        if(avg_units BETWEEN 40 AND 100, 15, 0) + if(mixed_use_count > 0, 10, 0) AS revenue_score,
        if(zip_buildings >= 3, 20, 0) AS density_score,
        if(building_count >= 5, 15, 0) + if(total_units >= 300, 15, 0) AS portfolio_score
    FROM rated
), totals AS (
    SELECT *, violation_score + revenue_score + density_score + portfolio_score AS priority_score FROM parts
)
SELECT *, CASE WHEN priority_score >= 75 THEN 'A' WHEN priority_score >= 50 THEN 'B' ELSE 'C' END AS tier,
    row_number() OVER (
        PARTITION BY market ORDER BY priority_score DESC, building_count DESC, total_units DESC, manager) AS rank_no
FROM totals
