SELECT bbl, zipcode, unitsres, yearbuilt, landuse, file_id
FROM $delivered_lots JOIN feed_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY bbl ORDER BY received_at DESC, file_id DESC, row_no DESC) = 1
