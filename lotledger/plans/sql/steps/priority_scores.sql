SELECT manager, portfolio_score, violation_score, revenue_score, density_score, priority_score FROM $report_scores
