WITH cleaned AS (
    SELECT row_no,
        list_transform([boro, block, lot, bbl], lambda piece: regexp_replace(trim(piece, $spaces), '\.0+\z', '')) AS p
    FROM registrations
), numbered AS (
    SELECT *,
        list_transform(p, lambda piece: if(regexp_full_match(piece, '[0-9]+'), try_cast(piece AS BIGINT), NULL)) AS n,
        coalesce(n[1], list_position(['MN', 'BX', 'BK', 'QN', 'SI'], upper(p[1]))) AS borough
    FROM cleaned
), candidates AS (
    SELECT row_no,
        CASE WHEN borough BETWEEN 1 AND 5 AND n[2] BETWEEN 1 AND 99999 AND n[3] BETWEEN 1 AND 9999
            THEN printf('%d%05d%04d', borough, n[2], n[3]) END AS pieces,
        nullif(regexp_extract(translate(p[4], '-/', ''), '\A[1-5][0-9]{9}\z'), '') AS whole
    FROM numbered
)
SELECT row_no, k.bbl AS plain_bbl, coalesce(pieces, whole) AS repaired_bbl,
    CASE WHEN pieces IS NOT NULL THEN 'pieces' WHEN whole IS NOT NULL THEN 'column' ELSE 'none' END AS key_source,
    coalesce(pieces <> whole, false) AS conflict,
    coalesce(coalesce(pieces, whole) IN (SELECT bbl FROM $prepare_lots), false) AS lot_found
FROM candidates JOIN $keyed_registrations k USING (row_no)
