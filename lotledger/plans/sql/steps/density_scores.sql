SELECT manager, zip_buildings, density_score FROM $report_scores
