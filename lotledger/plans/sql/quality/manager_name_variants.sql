WITH names AS (
    SELECT manager,
        coalesce(nullif(regexp_replace(lower(manager), '[^\p{L}\p{Nd}]', '', 'g'), ''), manager) AS name_key,
        count(*) AS contact_rows
    FROM $named_contacts
    GROUP BY manager
)
SELECT *, count(*) OVER (PARTITION BY name_key) AS spellings,
    first_value(manager) OVER (PARTITION BY name_key ORDER BY contact_rows DESC, manager) AS preferred
FROM names
