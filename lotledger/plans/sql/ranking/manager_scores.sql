SELECT m.* EXCLUDE (rank_no), s.violation_score, s.revenue_score, s.density_score, s.priority_score, s.tier, s.rank_no
FROM $manager_rollup m JOIN $report_scores s USING (manager)
