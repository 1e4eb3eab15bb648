WITH expected AS (
    SELECT DISTINCT delivery_id,
        unnest(['hpd_contacts.csv', 'hpd_registrations.csv', 'pluto.csv', 'hpd_violations.csv']) AS file_name
    FROM feed_files
)
SELECT delivery_id, 'sha256:' || file_name AS note_key, coalesce(sha256(file_text), 'MISSING (optional)') AS note_value
FROM expected LEFT JOIN feed_files USING (delivery_id, file_name)
