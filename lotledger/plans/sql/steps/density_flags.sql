SELECT contact_row_no, registration_row_no, lot_row_no, zip_buildings, density_flag FROM $building_table
