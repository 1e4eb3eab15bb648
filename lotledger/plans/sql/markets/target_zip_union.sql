WITH listed AS (
    SELECT zipcode, min(neighborhood_id) AS neighborhood_id, arg_min(neighborhood, neighborhood_id) AS neighborhood,
        count(DISTINCT neighborhood_id) AS listed_by
    FROM (SELECT *, unnest(zips) AS zipcode FROM neighborhoods)
    WHERE zipcode IS NOT NULL
    GROUP BY zipcode
)
SELECT listed.*, count(l.bbl) AS lot_rows, count(*) FILTER (l.unitsres BETWEEN 25 AND 120) AS in_range_rows
FROM listed LEFT JOIN $prepare_lots l USING (zipcode)
GROUP BY ALL
