SELECT registrationid, count(DISTINCT contact_row_no) AS contact_rows,
    count(DISTINCT registration_row_no) AS registration_rows, count(DISTINCT bbl) AS lots,
    count(*) AS joined_rows, joined_rows - contact_rows * lots AS surplus_rows
FROM $matched_rows
GROUP BY registrationid
HAVING surplus_rows > 0
