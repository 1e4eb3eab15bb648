WITH year_ends AS (
    SELECT make_date(unnest(range(2021, 2026)), 12, 31) AS market
), known AS (
    SELECT market, bbl, count(*) AS violation_count
    FROM $prepare_violations JOIN year_ends ON received_at::DATE <= market
    GROUP BY ALL
), market_rows AS (
    SELECT y.market, b.* REPLACE (coalesce(known.violation_count, 0) AS violation_count)
    FROM $building_table b
    JOIN registrations r ON r.row_no = b.registration_row_no
    JOIN year_ends y ON r.registered_on <= y.market AND (r.expires_on IS NULL OR r.expires_on >= y.market)
    LEFT JOIN known ON known.market = y.market AND known.bbl = b.bbl
), yearly AS (
    SELECT market AS as_of, manager, building_count, total_units, avg_units, violation_total,
        violation_score, revenue_score, density_score, priority_score, tier, rank_no
    FROM $market_scores
)
SELECT yearly.*, earlier.tier AS previous_tier
FROM yearly
LEFT JOIN yearly earlier ON earlier.manager = yearly.manager AND year(earlier.as_of) = year(yearly.as_of) - 1
