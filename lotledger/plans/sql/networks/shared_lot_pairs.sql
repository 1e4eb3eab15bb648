WITH sizes AS (SELECT manager, count(*) AS lots FROM $manager_lots GROUP BY manager)
SELECT p.manager AS manager_a, p.partner AS manager_b, p.lots AS shared_lots, p.target_lots AS shared_target_lots,
    a.lots AS lots_a, b.lots AS lots_b, p.lots / (a.lots + b.lots - p.lots) AS overlap
FROM $partnerships p JOIN sizes a ON a.manager = p.manager JOIN sizes b ON b.manager = p.partner
WHERE p.manager < p.partner AND p.lots >= 2
