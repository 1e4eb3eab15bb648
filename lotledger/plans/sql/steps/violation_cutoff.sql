SELECT coalesce(quantile_cont(violation_total / building_count, 0.75), 0) AS cutoff FROM $manager_rollup
