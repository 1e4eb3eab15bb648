WITH lots AS (SELECT DISTINCT bbl FROM $prepare_lots), uses AS (
    SELECT bbl, true AS registered FROM $prepare_registrations UNION ALL SELECT bbl, false FROM $prepare_violations
)
SELECT bbl, count(*) FILTER (registered) AS registration_rows, count(*) FILTER (NOT registered) AS violation_rows,
    (SELECT count(*) FROM lots WHERE left(lots.bbl, 6) = left(uses.bbl, 6)) AS block_lots
FROM uses ANTI JOIN lots USING (bbl)
GROUP BY bbl
