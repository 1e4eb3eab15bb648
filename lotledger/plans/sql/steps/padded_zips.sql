SELECT row_no, zipcode,
    regexp_extract(zipcode, '\A[+-]?') || repeat('0', 5 - length(zipcode))
        || regexp_replace(zipcode, '\A[+-]', '') AS padded
FROM tax_lots
