WITH deliveries AS (SELECT DISTINCT delivery_id FROM feed_files), findings AS (
    SELECT delivery_id, 1 AS step, 'missing_file' AS verdict, file_name AS problem
    FROM (SELECT *, unnest(['hpd_contacts.csv', 'hpd_registrations.csv', 'pluto.csv']) AS file_name FROM deliveries)
    ANTI JOIN feed_files USING (delivery_id, file_name)
    UNION ALL
    SELECT delivery_id, 2, 'unreadable', file_name FROM feed_files ANTI JOIN $readable_records USING (file_id)
    WHERE file_name IN ('hpd_contacts.csv', 'hpd_registrations.csv', 'pluto.csv', 'hpd_violations.csv')
    UNION ALL
    SELECT delivery_id, 3, 'missing_column', file_name || ':' || role
    FROM feed_files JOIN $resolve_headers USING (file_id)
    WHERE header IS NULL AND file_name <> 'hpd_violations.csv'
        AND role IN ('bbl', 'zipcode', 'unitsres', 'registrationid', 'managing_agent')
    UNION ALL
    SELECT delivery_id, 4, 'empty_join', NULL FROM deliveries ANTI JOIN $delivered_matches USING (delivery_id)
    UNION ALL
    SELECT delivery_id, 5, 'ok', NULL FROM deliveries
)
SELECT delivery_id, verdict, coalesce(list(problem ORDER BY problem) FILTER (problem IS NOT NULL), []) AS problems
FROM (SELECT * FROM findings QUALIFY step = min(step) OVER (PARTITION BY delivery_id))
GROUP BY ALL
