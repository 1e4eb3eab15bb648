WITH paths AS (
    SELECT c.row_no, r.row_no AS registration, r.bbl AS key, l.bbl AS lot, z.zipcode, l.unitsres
    FROM contacts c
    LEFT JOIN $keyed_registrations r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
    LEFT JOIN $prepare_lots l ON l.bbl = r.bbl
    LEFT JOIN $target_zips z ON z.zipcode = l.zipcode
)
SELECT row_no,
    CASE WHEN count(registration) = 0 THEN 'no_registration'
        WHEN count(key) = 0 THEN 'invalid_lot_key'
        WHEN count(lot) = 0 THEN 'no_lot'
        WHEN count(zipcode) = 0 THEN 'outside_zips'
        WHEN count(zipcode) FILTER (unitsres BETWEEN 25 AND 120) = 0 THEN 'outside_units'
        ELSE 'kept' END AS outcome,
    count(zipcode) FILTER (unitsres BETWEEN 25 AND 120) AS building_rows
FROM paths
GROUP BY row_no
