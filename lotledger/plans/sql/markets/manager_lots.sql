SELECT c.manager, l.bbl, l.zipcode, l.unitsres, l.mixed_use_flag, l.is_target,
    coalesce(list_sort(list(DISTINCT c.role) FILTER (c.role NOT IN $blanks)), []) AS roles,
    coalesce(v.violation_count, 0) AS violation_count
FROM $named_contacts c
JOIN $prepare_registrations r USING (registrationid)
JOIN $current_lots l ON l.bbl = r.bbl
LEFT JOIN $violations_per_lot v ON v.bbl = l.bbl
GROUP BY ALL
