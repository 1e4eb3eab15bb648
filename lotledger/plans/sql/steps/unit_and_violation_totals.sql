SELECT manager, total_units, violation_total FROM $manager_rollup
