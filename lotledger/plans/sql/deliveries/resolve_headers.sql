WITH roles(files, choices, keywords) AS (VALUES
    (['pluto.csv', 'hpd_registrations.csv', 'hpd_violations.csv'],
        ['boro+block+lot', 'borough+block+lot', 'bbl', 'borough_block_lot', 'boro_block_lot'], []::VARCHAR[][]),
    (['pluto.csv'], ['zipcode', 'zip', 'zip_code'], []),
    (['pluto.csv'], ['unitsres', 'units_res', 'residential_units'], [['units', 'res']]),
    (['pluto.csv'], ['yearbuilt', 'year_built'], []),
    (['pluto.csv'], ['landuse', 'land_use'], []),
    (['hpd_registrations.csv', 'hpd_contacts.csv'], ['registrationid', 'registration_id'], []),
    (['hpd_contacts.csv'],
        ['managing_agent', 'managingagent', 'agent_name', 'agentname', 'contact_name', 'ownername', 'owner_name',
         'ownercorpname', 'corporateownername', 'registrant_name', 'business_name', 'company_name', 'name',
         'entity_name'],
        [['name'], ['owner'], ['agent'], ['entity'], ['company']]),
    (['hpd_contacts.csv'],
        ['mailing_address', 'mailingaddress', 'businessaddress', 'business_address', 'address', 'contact_address',
         'streetaddress', 'street_address'], []),
    (['hpd_contacts.csv'],
        ['phone', 'phone1', 'businessphone', 'business_phone', 'contact_phone', 'phonenumber', 'phone_number'], [])
)
SELECT file_id, replace(choices[1], 'boro+block+lot', 'bbl') AS role,
    coalesce(
        list_filter(choices, lambda choice: list_has_all(headers, string_split(choice, '+')))[1],
        list_filter(headers, lambda name: list_bool_or(list_transform(
            keywords, lambda needed: list_bool_and(list_transform(needed, lambda word: contains(name, word))))))[1]
    ) AS header
FROM $readable_records JOIN feed_files USING (file_id) JOIN roles ON list_contains(files, file_name)
WHERE record_no = 0
