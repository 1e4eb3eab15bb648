SELECT 'contacts_rows' AS metric, count(*) AS row_count FROM contacts
UNION ALL SELECT 'registrations_rows', count(*) FROM registrations
UNION ALL SELECT 'pluto_rows', count(*) FROM tax_lots
UNION ALL SELECT 'violations_rows', count(*) FROM violations
UNION ALL SELECT 'merged_contacts_regs_rows', count(*)
    FROM contacts c LEFT JOIN $prepare_registrations r ON c.registrationid IS NOT DISTINCT FROM r.registrationid
UNION ALL SELECT 'merged_all_rows', count(*) FROM $matched_rows
UNION ALL SELECT 'filtered_rows', count(*) FROM $building_table
UNION ALL SELECT 'managers_rows', count(*) FROM $manager_rollup
