SELECT manager, building_count FROM $manager_rollup
