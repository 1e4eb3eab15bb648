WITH files AS (
    SELECT *, ['hpd_contacts.csv', 'hpd_registrations.csv', 'pluto.csv'] AS required,
        list_contains(required, file_name) AS is_required, file_name = 'hpd_violations.csv' AS is_violations
    FROM feed_files
), deliveries AS (
    SELECT delivery_id, required, list(file_name) AS names,
        CASE WHEN count(*) FILTER (is_required) = 3 THEN max(received_at) FILTER (is_required) END AS ready_at,
        bool_or(is_violations) AS has_violations,
        list([file_name, file_text] ORDER BY file_name) FILTER (is_required OR is_violations) AS texts
    FROM files GROUP BY ALL
)
SELECT delivery_id, list_filter(required, lambda name: NOT list_contains(names, name)) AS missing_files,
    ready_at, has_violations,
    CASE WHEN ready_at IS NOT NULL
        THEN nullif(first_value(delivery_id) OVER (PARTITION BY texts ORDER BY ready_at, delivery_id), delivery_id)
    END AS copy_of
FROM deliveries
