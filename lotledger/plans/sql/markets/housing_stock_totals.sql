WITH stock AS (
    SELECT left(bbl, 1) AS b, zipcode AS z,
        CASE WHEN unitsres < 25 THEN 'small' WHEN unitsres <= 120 THEN 'mid' WHEN unitsres > 120 THEN 'large'
            ELSE 'unknown' END AS s,
        unitsres, mixed_use_flag, bbl IN (SELECT bbl FROM $prepare_registrations) AS registered, violation_count
    FROM $current_lots l LEFT JOIN $violations_per_lot v USING (bbl)
)
SELECT (3 - grouping(b) - grouping(z) - grouping(s))::INT AS depth,
    coalesce(b, 'ALL') AS borough, coalesce(z, 'ALL') AS zipcode, coalesce(s, 'ALL') AS size_band, count(*) AS lots,
    coalesce(sum(unitsres) FILTER (unitsres > 0 AND isfinite(unitsres)), 0) AS units,
    count(*) FILTER (mixed_use_flag) AS mixed_use_lots, count(*) FILTER (registered) AS registered_lots,
    coalesce(sum(violation_count), 0)::BIGINT AS violation_rows
FROM stock
GROUP BY ROLLUP (b, z, s)
