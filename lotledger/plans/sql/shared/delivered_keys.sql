SELECT * FROM (SELECT * REPLACE ($lot_key AS bbl) FROM (SELECT *, bbl AS raw_key FROM $delivered_rows))
WHERE bbl IS NOT NULL
