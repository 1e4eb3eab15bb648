WITH counts AS (
    SELECT delivery_id, bbl, count(*) AS cited FROM $delivered_keys WHERE file_name = 'hpd_violations.csv' GROUP BY ALL
), market_rows AS (
    SELECT *, delivery_id AS market, regexp_replace(managing_agent, $space_run, ' ', 'g') AS manager,
        coalesce(cited, 0) AS violation_count, trim(landuse, $spaces) = '04' AS mixed_use_flag
    FROM $delivered_matches
    JOIN $validate_deliveries USING (delivery_id)
    JOIN $target_zips USING (zipcode)
    LEFT JOIN counts USING (delivery_id, bbl)
    WHERE verdict = 'ok' AND unitsres BETWEEN 25 AND 120
), details AS (
    SELECT market, manager,
        arg_min(mailing_address, record_no) FILTER (lower(mailing_address) NOT IN ('', 'nan', 'none')) AS address,
        arg_min(phone, record_no) FILTER (lower(phone) NOT IN ('', 'nan', 'none')) AS number,
        string_agg(DISTINCT zipcode, ', ' ORDER BY zipcode) AS zip_codes
    FROM market_rows GROUP BY ALL
)
SELECT market AS delivery_id, manager,
    coalesce(address, '') AS mailing_address, coalesce(number, '') AS phone, zip_codes,
    building_count, total_units, avg_units, violation_total,
    violation_score, revenue_score, density_score, priority_score, tier, rank_no
FROM $market_scores JOIN details USING (market, manager)
