SELECT row_no, registration_id AS registrationid, $lot_key AS bbl, registered_on, expires_on
FROM (SELECT *, $joined_pieces AS raw_key FROM (SELECT *, [boro, block, lot] AS pieces FROM registrations))
