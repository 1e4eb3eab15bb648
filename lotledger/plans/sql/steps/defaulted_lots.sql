SELECT file_id, record_no AS row_no, yearbuilt, landuse
FROM $delivered_rows
WHERE header_of['bbl'] IS NOT NULL AND header_of['zipcode'] IS NOT NULL AND header_of['unitsres'] IS NOT NULL
