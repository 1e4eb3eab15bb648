SELECT manager, priority_score, building_count, total_units, rank_no FROM $report_scores
