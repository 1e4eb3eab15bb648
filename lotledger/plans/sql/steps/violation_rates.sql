SELECT manager, rate FROM $report_scores
