SELECT bbl, violation_count AS count_estimate, sum(violation_count) OVER ()::BIGINT AS total_rows
FROM $violations_per_lot
QUALIFY 1000 * count_estimate >= total_rows
