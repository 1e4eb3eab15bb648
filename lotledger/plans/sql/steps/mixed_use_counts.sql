SELECT manager, mixed_use_count FROM $manager_rollup
