SELECT manager, sum(unitsres) / count(*) AS mean_units FROM $building_table GROUP BY manager
