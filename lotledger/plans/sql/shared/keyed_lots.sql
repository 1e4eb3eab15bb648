SELECT * REPLACE ($lot_key AS bbl) FROM (SELECT *, bbl AS raw_key FROM tax_lots)
