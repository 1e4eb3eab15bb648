SELECT manager, count(*) AS building_rows FROM $building_table GROUP BY manager
