SELECT file_id, record_no AS row_no, header_of['bbl'] AS header, bbl
FROM $delivered_keys WHERE header_of['registrationid'] IS NOT NULL
