SELECT c.row_no AS contact_row_no, c.registrationid, r.row_no AS registration_row_no, r.bbl
FROM contacts c LEFT JOIN $prepare_registrations r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
