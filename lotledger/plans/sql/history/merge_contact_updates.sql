WITH winners AS (
    SELECT * FROM $valid_updates
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT row_no, NULL::BIGINT AS update_id, contact_id, registrationid, contact_type, agent_name, business_address, phone
FROM contacts ANTI JOIN winners USING (contact_id)
UNION ALL
SELECT NULL, update_id, contact_id, registrationid, contact_type, agent_name, business_address, phone
FROM winners WHERE change_kind = 'upsert'
