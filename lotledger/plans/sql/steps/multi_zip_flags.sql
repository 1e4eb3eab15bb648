SELECT manager, zip_codes, multi_zip_flag FROM $manager_rollup
