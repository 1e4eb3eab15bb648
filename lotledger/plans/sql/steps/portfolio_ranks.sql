SELECT manager, building_count, total_units, rank_no FROM $manager_rollup
