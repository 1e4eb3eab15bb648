WITH quarters AS (
    SELECT manager, date_trunc('quarter', inspected_on)::DATE AS quarter_start, count(*) AS new_violations
    FROM $manager_lots JOIN $current_violations USING (bbl)
    WHERE is_target AND inspected_on IS NOT NULL
    GROUP BY ALL
), looking_back AS (
    SELECT q.*, p.new_violations AS earlier, date_diff('quarter', p.quarter_start, q.quarter_start) AS back
    FROM quarters q JOIN quarters p USING (manager)
)
SELECT manager, quarter_start, new_violations,
    sum(if(back = 1, earlier, 0))::BIGINT AS previous_quarter, sum(if(back = 4, earlier, 0))::BIGINT AS year_before,
    sum(if(back BETWEEN 0 AND 3, earlier, 0))::BIGINT AS trailing_year
FROM looking_back
GROUP BY ALL
