SELECT row_no, business_address, trim(coalesce(business_address, 'nan'), $spaces) AS cleaned FROM contacts
