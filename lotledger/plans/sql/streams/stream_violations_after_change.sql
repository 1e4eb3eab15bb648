SELECT DISTINCT update_id, bbl, violationid, (inspected_on - changed_at::DATE)::INT AS days_after, contact_id
FROM $valid_updates u JOIN $prepare_registrations r USING (registrationid) JOIN $prepare_violations v USING (bbl)
WHERE change_kind = 'upsert' AND lower(trim(contact_type, $spaces)) = 'agent' AND days_after BETWEEN 1 AND 30
