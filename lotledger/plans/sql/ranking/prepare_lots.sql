SELECT * FROM $cleaned_lots WHERE bbl IS NOT NULL
