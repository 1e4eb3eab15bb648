SELECT r.*, l.row_no AS lot_row_no, zipcode, unitsres, yearbuilt, landuse
FROM $prepare_registrations r JOIN $prepare_lots l USING (bbl)
