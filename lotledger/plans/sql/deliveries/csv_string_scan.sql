SELECT file_id, record_no, headers,
    list_transform(headers, lambda header, place:
        if(list_contains($missing_tokens, fields[place]), NULL, fields[place]))
        AS fields
FROM $readable_records
WHERE record_no > 0
