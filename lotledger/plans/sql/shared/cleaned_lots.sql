-- All lot rows, with or without a valid key.
WITH parsed AS (
    SELECT row_no, bbl, landuse,
        regexp_replace(
            trim(regexp_replace(coalesce(zipcode, ''), '\.0\n?\z', ''), $spaces), '(?i)\A(nan|none)\z', '') AS zip,
        list_transform([unitsres, yearbuilt], lambda text: CASE
            WHEN regexp_full_match(text, '(?i)[+-]?inf(inity)?') THEN if(text[1] = '-', '-inf', 'inf')::DOUBLE
            WHEN regexp_full_match(text, '[\t-\r ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\t-\r ]*')
                AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
        END) AS numbers
    FROM $keyed_lots
)
SELECT row_no, bbl,
    regexp_extract(zip, '\A[+-]?') || repeat('0', 5 - length(zip)) || regexp_replace(zip, '\A[+-]', '') AS zipcode,
    numbers[1] AS unitsres, numbers[2] AS yearbuilt, landuse
FROM parsed
