WITH kept AS (
    SELECT *, count(DISTINCT bbl) OVER (PARTITION BY managing_agent, zipcode) AS zip_buildings
    FROM $matched_rows
    WHERE neighborhood IS NOT NULL AND unitsres BETWEEN 25 AND 120
)
SELECT * EXCLUDE (manager), zip_buildings >= 3 AS density_flag, manager FROM kept
