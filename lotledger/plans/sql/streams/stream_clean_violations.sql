SELECT DISTINCT violationid, received_at, bbl, zipcode, coalesce(is_target, false) AS is_target,
    violation_class, violation_status, inspected_on, status_on
FROM $prepare_violations v LEFT JOIN $current_lots l USING (bbl)
