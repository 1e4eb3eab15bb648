SELECT *, regexp_replace(managing_agent, $space_run, ' ', 'g') AS manager,
    lower(trim(contact_type, $spaces)) AS role
FROM $prepare_contacts
WHERE lower(managing_agent) NOT IN $blanks
