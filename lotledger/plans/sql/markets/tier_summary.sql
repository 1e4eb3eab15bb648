WITH by_area AS (
    SELECT unnest([b.neighborhood, 'ALL']) AS neighborhood, s.tier, manager, s.priority_score, b.bbl, b.unitsres
    FROM $building_table b JOIN $report_scores s USING (manager)
), cells AS (
    SELECT * REPLACE (unnest([tier, 'ALL']) AS tier) FROM by_area
), people AS (
    SELECT neighborhood, tier, count(*) AS managers, avg(priority_score) AS mean_score
    FROM (SELECT DISTINCT neighborhood, tier, manager, priority_score FROM cells) GROUP BY ALL
), places AS (
    SELECT neighborhood, tier, count(*) AS lots, sum(most) AS units
    FROM (SELECT neighborhood, tier, bbl, max(unitsres) AS most FROM cells GROUP BY ALL) GROUP BY ALL
)
SELECT neighborhood, tier, managers, lots, units, mean_score FROM people JOIN places USING (neighborhood, tier)
