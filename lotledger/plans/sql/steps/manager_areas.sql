SELECT manager, neighborhoods, zip_codes FROM $manager_rollup
