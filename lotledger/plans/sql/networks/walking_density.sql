WITH located AS (
    SELECT m.manager, bbl, xcoord::BIGINT AS x, ycoord::BIGINT AS y
    FROM $manager_lots m JOIN $current_lots USING (bbl)
    WHERE m.is_target
), counted AS (
    SELECT manager, a.bbl, count(*) AS nearby
    FROM located a JOIN located b USING (manager)
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1320 ** 2
    GROUP BY ALL
)
SELECT manager, count(*) AS located_lots, max(nearby) AS most_nearby,
    first(bbl ORDER BY nearby DESC, bbl) AS anchor_bbl, max(nearby) >= 3 AS walking_flag, density_flag
FROM counted JOIN $manager_rollup USING (manager)
GROUP BY ALL
