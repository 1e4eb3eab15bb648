SELECT manager, tier, priority_score, sha256(manager) AS draw, count(*) OVER (PARTITION BY tier) AS tier_managers,
    tier_managers / least(tier_managers, 25) AS weight
FROM $report_scores
QUALIFY row_number() OVER (PARTITION BY tier ORDER BY draw) <= 25
