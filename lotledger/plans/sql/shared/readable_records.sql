-- The records of every readable CSV file, the header as number 0.
WITH texts AS (
    SELECT file_id, '(?:"(?:[^"]|"")*(?:"|\z))?[^,\r\n]*' AS field,
        regexp_extract_all(regexp_replace(file_text, '\A\x{FEFF}', ''), field || '(?:,' || field || ')*') AS found,
        list_filter(found, lambda line: regexp_matches(line, '[^ \t]')) AS lines
    FROM feed_files WHERE ends_with(file_name, '.csv')
), records AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no,
        regexp_extract_all(',' || unnest(lines), ',(' || field || ')', 1) AS quoted
    FROM texts
), unquoted AS (
    SELECT file_id, record_no, regexp_full_match(quoted[-1], '"([^"]|"")*') AS unclosed,
        list_transform(quoted, lambda value: if(
            value[1] = '"',
            replace(regexp_extract(value, '\A"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(value, '\A"(?:[^"]|"")*"?', ''),
            value)) AS fields
    FROM records
)
SELECT file_id, record_no, fields,
    list_transform(arg_min(fields, record_no) OVER file, lambda header: trim(lower(header), $spaces)) AS headers
FROM unquoted
WINDOW file AS (PARTITION BY file_id)
QUALIFY NOT bool_or(unclosed) OVER file AND max(len(fields)) OVER file = len(headers)
