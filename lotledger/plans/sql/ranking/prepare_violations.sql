SELECT * EXCLUDE (raw_key) FROM $keyed_violations WHERE bbl IS NOT NULL
