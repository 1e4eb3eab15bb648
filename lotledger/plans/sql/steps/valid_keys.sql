SELECT 'registrations' AS feed, bbl FROM $prepare_registrations
UNION ALL SELECT 'tax_lots', bbl FROM $prepare_lots
UNION ALL SELECT 'violations', bbl FROM $prepare_violations
