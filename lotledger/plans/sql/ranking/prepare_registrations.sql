SELECT row_no, registrationid, bbl FROM $keyed_registrations WHERE bbl IS NOT NULL
