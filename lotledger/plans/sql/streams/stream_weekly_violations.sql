WITH states AS (
    SELECT DISTINCT *, upper(trim(violation_status, $spaces)) AS status
    FROM $prepare_violations WHERE status_on IS NOT NULL
)
SELECT zipcode, date_trunc('week', status_on)::DATE AS week_start, count(*) AS states,
    count(*) FILTER (status = 'OPEN') AS opened, count(*) FILTER (status IN ('CLOSED', 'DISMISSED')) AS ended,
    count(*) FILTER (received_at::DATE - status_on > 7) AS late
FROM states JOIN $current_lots USING (bbl)
GROUP BY ALL
