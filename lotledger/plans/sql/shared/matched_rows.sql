-- Every matching contact, registration and lot row, before any filter.
SELECT c.row_no AS contact_row_no, r.row_no AS registration_row_no, l.row_no AS lot_row_no,
    c.* EXCLUDE (row_no), l.* EXCLUDE (row_no), z.neighborhood,
    coalesce(v.violation_count, 0) AS violation_count,
    coalesce(trim(l.landuse, $spaces) = '04', false) AS mixed_use_flag,
    regexp_replace(c.managing_agent, $space_run, ' ', 'g') AS manager
FROM $prepare_contacts c
JOIN $prepare_registrations r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
JOIN $prepare_lots l ON l.bbl = r.bbl
LEFT JOIN $target_zips z ON z.zipcode = l.zipcode
LEFT JOIN $violations_per_lot v ON v.bbl = l.bbl
