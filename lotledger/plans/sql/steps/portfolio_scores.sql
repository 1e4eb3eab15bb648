SELECT manager, building_count, total_units, portfolio_score FROM $report_scores
