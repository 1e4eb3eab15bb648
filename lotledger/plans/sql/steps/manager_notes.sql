SELECT manager, notes FROM $manager_rollup
