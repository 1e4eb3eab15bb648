SELECT row_no, managing_agent, regexp_replace(managing_agent, $space_run, ' ', 'g') AS manager FROM $prepare_contacts
