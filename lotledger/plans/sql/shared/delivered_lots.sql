WITH tax_lots AS (
    SELECT * FROM $delivered_rows WHERE header_of['zipcode'] IS NOT NULL AND header_of['unitsres'] IS NOT NULL
)
SELECT *, row_no[1] AS delivery_id, row_no[2] AS file_id FROM $prepare_lots
