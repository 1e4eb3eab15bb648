WITH keys AS (
    SELECT 'registrations' AS feed, bbl FROM $keyed_registrations
    UNION ALL SELECT 'tax_lots', bbl FROM $keyed_lots
    UNION ALL SELECT 'violations', bbl FROM $keyed_violations
), judged AS (
    SELECT *, CASE
        WHEN bbl IS NULL THEN 'rejected'
        WHEN NOT regexp_full_match(bbl, '[1-5][0-9]{9}') THEN 'suspect'
        WHEN bbl NOT IN (SELECT bbl FROM $prepare_lots) THEN 'unknown_lot'
        ELSE 'good' END AS outcome
    FROM keys
)
SELECT feed, outcome, count(*) AS row_count, count(DISTINCT bbl) AS distinct_keys,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM judged
GROUP BY feed, outcome
