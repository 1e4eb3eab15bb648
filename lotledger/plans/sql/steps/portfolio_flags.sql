SELECT manager, building_count, portfolio_flag FROM $manager_rollup
