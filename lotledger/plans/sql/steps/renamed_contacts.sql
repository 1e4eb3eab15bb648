SELECT file_id, record_no AS row_no, registrationid, managing_agent, mailing_address, phone
FROM $delivered_rows
WHERE header_of['registrationid'] IS NOT NULL AND header_of['managing_agent'] IS NOT NULL
