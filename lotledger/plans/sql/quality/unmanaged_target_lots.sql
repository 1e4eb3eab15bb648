WITH registered AS (SELECT * FROM $prepare_registrations)
SELECT bbl, zipcode, unitsres, address,
    CASE WHEN bbl NOT IN (SELECT bbl FROM registered) THEN 'unregistered'
        WHEN bbl NOT IN (SELECT bbl FROM registered JOIN contacts USING (registrationid)) THEN 'no_contacts'
        ELSE 'unnamed' END AS reason,
    coalesce(violation_count, 0) AS violation_count
FROM $current_lots l LEFT JOIN $violations_per_lot v USING (bbl)
WHERE is_target AND bbl NOT IN (SELECT bbl FROM $manager_lots)
