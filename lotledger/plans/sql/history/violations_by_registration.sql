SELECT v.violationid, v.bbl, v.inspected_on, r.row_no AS registration_row_no, r.registrationid,
    count(r.row_no) OVER (PARTITION BY v.violationid) AS candidates
FROM $current_violations v
LEFT JOIN $keyed_registrations r
    ON r.bbl = v.bbl AND v.inspected_on BETWEEN r.registered_on AND coalesce(r.expires_on, DATE '9999-12-31')
WHERE v.bbl IS NOT NULL AND v.inspected_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v.violationid ORDER BY r.registered_on DESC, r.row_no DESC) = 1
