WITH sources AS (
    SELECT 'contacts' AS feed, 800000::BIGINT AS row_cap, count(*) AS source_rows FROM contacts
    UNION ALL SELECT 'registrations', 300000, count(*) FROM registrations
    UNION ALL SELECT 'tax_lots', 1200000, count(*) FROM tax_lots
    UNION ALL SELECT 'violations', 1200000, count(*) FROM violations
)
SELECT *, least(row_cap, source_rows) AS landed_rows, source_rows > row_cap AS truncated FROM sources
