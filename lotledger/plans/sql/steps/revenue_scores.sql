SELECT manager, avg_units, mixed_use_count, revenue_score FROM $report_scores
