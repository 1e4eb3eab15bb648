WITH events AS (
    (SELECT *, 'upsert' AS change_kind FROM contacts WHERE contact_id IS NOT NULL
        QUALIFY row_no = max(row_no) OVER (PARTITION BY contact_id))
    UNION ALL BY NAME
    (SELECT * FROM $valid_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY contact_id, changed_at))
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY contact_id ORDER BY changed_at NULLS FIRST) AS valid_to FROM events
)
SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY changed_at NULLS FIRST)::INT AS version_no,
    changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
    registrationid, contact_type, agent_name, business_address, phone
FROM periods
WHERE change_kind = 'upsert'
