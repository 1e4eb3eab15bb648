WITH local AS (SELECT zipcode, manager, count(DISTINCT bbl) AS local_buildings FROM $building_table GROUP BY ALL)
SELECT zipcode,
    row_number() OVER (
        PARTITION BY zipcode ORDER BY priority_score DESC, local_buildings DESC, manager)::INT AS rank_no,
    manager, local_buildings, priority_score, tier, mailing_address, phone
FROM local JOIN (SELECT * EXCLUDE (rank_no) FROM $manager_scores) USING (manager)
WHERE lower(manager) NOT IN $blanks AND (lower(mailing_address) NOT IN $blanks OR lower(phone) NOT IN $blanks)
QUALIFY rank_no <= 10
