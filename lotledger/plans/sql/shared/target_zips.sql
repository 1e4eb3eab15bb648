SELECT * FROM (VALUES
    ('10021', 'Upper East Side (Manhattan)'), ('10028', 'Upper East Side (Manhattan)'),
    ('10075', 'Upper East Side (Manhattan)'), ('11209', 'Bay Ridge (Brooklyn)'),
    ('11374', 'Forest Hills / Rego Park (Queens)'), ('11375', 'Forest Hills / Rego Park (Queens)')
) AS zips(zipcode, neighborhood)
