WITH flagged AS (
    SELECT l.bbl, l.* EXCLUDE (bbl), t.address, t.numfloors, t.bldgarea, t.comarea, t.assesstot, t.xcoord, t.ycoord,
        coalesce(trim(l.landuse, $spaces) = '04', false) AS mixed_use_flag,
        coalesce(l.zipcode IN (SELECT zipcode FROM $target_zips) AND l.unitsres BETWEEN 25 AND 120, false) AS is_target
    FROM $prepare_lots l JOIN tax_lots t USING (row_no)
)
SELECT *, count(*) OVER lot AS versions,
    count(DISTINCT (zipcode, unitsres, mixed_use_flag)) OVER lot > 1 AS conflicting
FROM flagged
WINDOW lot AS (PARTITION BY bbl)
QUALIFY row_no = max(row_no) OVER lot
