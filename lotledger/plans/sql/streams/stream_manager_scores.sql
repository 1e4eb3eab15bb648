SELECT manager, violation_total, cutoff, violation_score, priority_score, tier FROM $report_scores
