WITH held AS (SELECT * FROM $manager_lots WHERE list_contains(roles, 'agent')), shares AS (
    SELECT zipcode, manager, count(*) / sum(count(*)) OVER (PARTITION BY zipcode) AS share,
        row_number() OVER (PARTITION BY zipcode ORDER BY count(*) DESC, manager) AS place
    FROM held GROUP BY zipcode, manager
)
SELECT zipcode, count(*) AS agents, (SELECT count(DISTINCT bbl) FROM held WHERE held.zipcode = shares.zipcode) AS lots,
    arg_min(manager, place) AS top_agent, sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS hhi
FROM shares
GROUP BY zipcode
