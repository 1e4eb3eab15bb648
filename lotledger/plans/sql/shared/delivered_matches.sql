SELECT l.* EXCLUDE (row_no, file_id), c.record_no,
    trim(coalesce(c.managing_agent, 'nan'), $spaces) AS managing_agent,
    trim(c.mailing_address, $spaces) AS mailing_address, trim(c.phone, $spaces) AS phone
FROM $delivered_rows c
JOIN $delivered_keys r ON r.delivery_id = c.delivery_id AND r.registrationid IS NOT DISTINCT FROM c.registrationid
JOIN $delivered_lots l ON l.delivery_id = r.delivery_id AND l.bbl = r.bbl
WHERE c.file_name = 'hpd_contacts.csv' AND r.file_name = 'hpd_registrations.csv'
