WITH lots AS (
    SELECT *, left(bbl, 6) AS block, nullif(nullif(regexp_extract(zipcode, '\A[0-9]{5}'), ''), '00000') AS own
    FROM $current_lots
), votes AS (
    SELECT block, zipcode AS block_zip FROM lots WHERE zipcode = own GROUP BY block, zipcode
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY count(*) DESC, zipcode) = 1
)
SELECT bbl, zipcode, coalesce(own, block_zip) AS proposed_zip,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN block_zip IS NOT NULL THEN 'block' ELSE 'none' END AS basis,
    coalesce(coalesce(own, block_zip) IN (SELECT zipcode FROM $target_zips) AND unitsres BETWEEN 25 AND 120, false)
        AS becomes_target
FROM lots LEFT JOIN votes USING (block)
WHERE zipcode IS DISTINCT FROM own
