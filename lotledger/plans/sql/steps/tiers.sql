SELECT manager, priority_score, tier FROM $report_scores
