SELECT manager,
    coalesce(arg_min(mailing_address, contact_row_no) FILTER (lower(mailing_address) NOT IN ('', 'nan', 'none')), '')
        AS mailing_address,
    coalesce(arg_min(phone, contact_row_no) FILTER (lower(phone) NOT IN ('', 'nan', 'none')), '') AS phone,
    string_agg(DISTINCT neighborhood, ', ' ORDER BY neighborhood) AS neighborhoods,
    string_agg(DISTINCT zipcode, ', ' ORDER BY zipcode) AS zip_codes,
    count(DISTINCT bbl) AS building_count,
    sum(unitsres) AS total_units,
    round_even(sum(unitsres) / count(*) * 10, 0) / 10 AS avg_units,
    sum(violation_count)::BIGINT AS violation_total,
    count(*) FILTER (mixed_use_flag) AS mixed_use_count,
    bool_or(density_flag) AS density_flag,
    count(DISTINCT bbl) >= 5 AS portfolio_flag,
    count(DISTINCT zipcode) >= 2 AS multi_zip_flag,
    'UnitsRes filtered 25-120; Density flag uses same-ZIP heuristic (>=3 buildings/ZIP). '
        || 'Mixed-use inferred from PLUTO LandUse==''04''.' AS notes,
    row_number() OVER (ORDER BY count(DISTINCT bbl) DESC, sum(unitsres) DESC, manager) AS rank_no
FROM $building_table
GROUP BY manager
