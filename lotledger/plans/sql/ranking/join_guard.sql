SELECT count(*) AS joined_rows, count(*) > 0 AS passed,
    (SELECT coalesce(list(bbl ORDER BY row_no)[1:5], []) FROM $prepare_registrations) AS registration_keys,
    (SELECT coalesce(list(bbl ORDER BY row_no)[1:5], []) FROM $prepare_lots) AS lot_keys
FROM $matched_rows
