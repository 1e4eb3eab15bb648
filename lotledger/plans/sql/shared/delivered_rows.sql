-- The records of readable feed files under canonical names, in the form of the raw tables.
WITH roles AS (
    SELECT file_id, map(list(role), list(header)) AS header_of FROM $resolve_headers GROUP BY file_id
), valued AS (
    SELECT *, list_transform(
        string_split(header_of['bbl'], '+'), lambda part: fields[list_position(headers, part)]) AS pieces
    FROM $csv_string_scan JOIN roles USING (file_id) JOIN feed_files USING (file_id)
)
SELECT [delivery_id, file_id, record_no] AS row_no, file_id, delivery_id, file_name, received_at, record_no, header_of,
    if(len(pieces) = 3, $joined_pieces, pieces[1]) AS bbl,
    fields[list_position(headers, header_of['zipcode'])] AS zipcode,
    fields[list_position(headers, header_of['unitsres'])] AS unitsres,
    fields[list_position(headers, header_of['yearbuilt'])] AS yearbuilt,
    fields[list_position(headers, header_of['landuse'])] AS landuse,
    fields[list_position(headers, header_of['registrationid'])] AS registrationid,
    fields[list_position(headers, header_of['managing_agent'])] AS managing_agent,
    if(header_of['mailing_address'] IS NULL, '', fields[list_position(headers, header_of['mailing_address'])])
        AS mailing_address,
    if(header_of['phone'] IS NULL, '', fields[list_position(headers, header_of['phone'])]) AS phone
FROM valued
