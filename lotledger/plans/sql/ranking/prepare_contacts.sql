SELECT row_no, contact_id, registrationid, contact_type,
    trim(coalesce(agent_name, 'nan'), $spaces) AS managing_agent,
    trim(coalesce(business_address, 'nan'), $spaces) AS mailing_address,
    trim(coalesce(phone, 'nan'), $spaces) AS phone
FROM contacts
