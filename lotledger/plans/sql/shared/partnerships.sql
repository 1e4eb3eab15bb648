WITH held AS (SELECT * FROM $manager_lots)
SELECT a.manager, b.manager AS partner, count(*) AS lots, count(*) FILTER (a.is_target) AS target_lots
FROM held a JOIN held b ON a.bbl = b.bbl AND a.manager <> b.manager
GROUP BY ALL
