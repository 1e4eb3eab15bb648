SELECT manager, violation_total, building_count, cutoff, violation_score FROM $report_scores
