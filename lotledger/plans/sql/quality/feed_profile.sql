WITH cells AS (
    SELECT 'contacts' AS feed, column_name, value FROM contacts UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (registrationid, contact_type, agent_name, business_address, phone))
    UNION ALL SELECT 'registrations', column_name, value FROM registrations UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (registration_id, boro, block, lot, bbl))
    UNION ALL SELECT 'tax_lots', column_name, value FROM tax_lots UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (bbl, zipcode, unitsres, yearbuilt, landuse, address))
    UNION ALL SELECT 'violations', column_name, value FROM violations UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (bbl, violation_class, description, violation_status))
)
SELECT feed, column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(*) FILTER (list_contains($missing_tokens, value)) AS token_rows,
    count(*) FILTER (value <> trim(value, $spaces)) AS untrimmed_rows,
    count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
