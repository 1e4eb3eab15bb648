SELECT file_id, header, list_position(['registrationid', 'registration_id'], header) AS alias_no
FROM $resolve_headers WHERE role = 'registrationid'
