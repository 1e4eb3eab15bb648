WITH held AS (SELECT * FROM $building_table), phones AS (
    SELECT manager, list(phone ORDER BY uses DESC, phone) AS phones
    FROM (SELECT manager, phone, count(*) AS uses FROM held WHERE lower(phone) NOT IN $blanks GROUP BY ALL)
    GROUP BY manager
), buildings AS (
    SELECT manager, list(struct_pack(bbl, zipcode, unitsres, violation_count, mixed_use_flag) ORDER BY bbl) AS buildings
    FROM (SELECT * FROM held QUALIFY row_number() OVER (PARTITION BY manager, bbl ORDER BY lot_row_no DESC) = 1)
    GROUP BY manager
)
SELECT manager, tier, priority_score, mailing_address, coalesce(phones.phones, []) AS phones, buildings.buildings
FROM $manager_scores JOIN buildings USING (manager) LEFT JOIN phones USING (manager)
WHERE tier IN ('A', 'B') AND lower(manager) NOT IN $blanks
