SELECT contact_row_no, registration_row_no, lot_row_no, managing_agent, zipcode, zip_buildings FROM $building_table
