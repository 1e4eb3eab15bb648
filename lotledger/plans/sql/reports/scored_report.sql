SELECT * FROM $manager_scores AS report(
    "Managing Agent Name", "Mailing Address", "Phone", "Neighborhood", "ZIP Code(s)", "# Buildings Managed",
    "Total Units", "Avg Units per Building", "Violation Count (Total)", "Mixed-use Buildings Count", "Density Flag",
    "Portfolio Operator Flag (5+)", "Multi-ZIP Flag", "Notes", "Violation Score", "Revenue Potential Score",
    "Density Score", "Total Priority Score (0-100)", "Recommended Tier (A/B/C)", "Rank")
