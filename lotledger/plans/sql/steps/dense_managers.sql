SELECT manager, density_flag FROM $manager_rollup
