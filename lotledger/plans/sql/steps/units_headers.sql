SELECT file_id, header, list_position(['unitsres', 'units_res', 'residential_units'], header) AS alias_no
FROM $resolve_headers WHERE role = 'unitsres'
