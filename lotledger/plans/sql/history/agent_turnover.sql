WITH serving AS (
    SELECT bbl, registered_on AS changed_on, list_sort(list(DISTINCT name_key)) AS agents
    FROM $named_contacts JOIN $manager_name_variants USING (manager) JOIN $keyed_registrations USING (registrationid)
    WHERE role = 'agent' AND bbl IS NOT NULL AND registered_on IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(changed_on) OVER lot AS previous_on, lag(agents) OVER lot AS former
    FROM serving WINDOW lot AS (PARTITION BY bbl ORDER BY changed_on)
)
SELECT bbl, changed_on, previous_on,
    list_filter(agents, lambda agent: NOT list_contains(former, agent)) AS gained,
    list_filter(former, lambda agent: NOT list_contains(agents, agent)) AS lost
FROM compared
WHERE previous_on IS NOT NULL AND agents <> former
