WITH names AS (
    SELECT registrationid, coalesce(preferred, managing_agent) AS manager
    FROM $prepare_contacts
    LEFT JOIN $manager_name_variants v ON v.manager = regexp_replace(managing_agent, $space_run, ' ', 'g')
), keys AS (
    SELECT registration_id, coalesce(repaired_bbl, plain_bbl) AS bbl
    FROM registrations JOIN $repair_lot_keys USING (row_no)
), lots AS (
    SELECT bbl, coalesce(proposed_zip, zipcode) AS zipcode, unitsres, trim(landuse, $spaces) = '04' AS mixed_use_flag
    FROM $prepare_lots LEFT JOIN $fill_missing_zips USING (bbl, zipcode)
), market_rows AS (
    SELECT 0 AS market, manager, manager AS managing_agent, lots.*, coalesce(violation_count, 0) AS violation_count
    FROM names
    JOIN keys ON registrationid IS NOT DISTINCT FROM registration_id
    JOIN lots USING (bbl)
    JOIN $target_zips USING (zipcode)
    LEFT JOIN $violations_per_lot USING (bbl)
    WHERE unitsres BETWEEN 25 AND 120
)
SELECT manager, building_count, total_units, avg_units, violation_total,
    violation_score, revenue_score, density_score, priority_score, tier, rank_no, reported_score
FROM $market_scores
LEFT JOIN (SELECT manager, priority_score AS reported_score FROM $report_scores) USING (manager)
