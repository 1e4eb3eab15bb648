SELECT contact_row_no, registration_row_no, lot_row_no, bbl, zipcode, unitsres, yearbuilt, landuse FROM $matched_rows
