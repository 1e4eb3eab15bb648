WITH periods AS (
    SELECT bbl, registered_on AS first_day, coalesce(expires_on, DATE '2025-12-31') AS last_day
    FROM $keyed_registrations
    WHERE bbl IS NOT NULL AND first_day <= last_day
), starts AS (
    SELECT DISTINCT bbl, last_day + 1 AS gap_start
    FROM periods p
    WHERE last_day < DATE '2025-12-31'
        AND NOT EXISTS (
            SELECT 1 FROM periods o WHERE o.bbl = p.bbl AND p.last_day + 1 BETWEEN o.first_day AND o.last_day)
)
SELECT bbl, gap_start, least(min(first_day - 1) FILTER (first_day > gap_start), DATE '2025-12-31') AS gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days, gap_end = DATE '2025-12-31' AS lapsed
FROM starts JOIN periods USING (bbl)
GROUP BY bbl, gap_start
