SELECT file_id, header, list_position(
    ['managing_agent', 'managingagent', 'agent_name', 'agentname', 'contact_name', 'ownername', 'owner_name',
     'ownercorpname', 'corporateownername', 'registrant_name', 'business_name', 'company_name', 'name', 'entity_name'],
    header) AS alias_no
FROM $resolve_headers WHERE role = 'managing_agent'
