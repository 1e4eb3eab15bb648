SELECT violationid, bbl,
    nullif(upper(trim(violation_class, $spaces)), '') AS violation_class,
    nullif(upper(trim(violation_status, $spaces)), '') AS violation_status,
    inspected_on, status_on, received_at
FROM $keyed_violations
QUALIFY row_number() OVER (PARTITION BY violationid ORDER BY status_on DESC NULLS LAST, received_at DESC) = 1
