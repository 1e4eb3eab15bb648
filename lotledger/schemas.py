"""Schemas of the Parquet tables in a data directory."""

CONTACT_FIELDS = (
    "registrationid",
    "contact_type",
    "agent_name",
    "business_address",
    "phone",
)
CONTACT_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in CONTACT_FIELDS)

SCHEMAS = {
    "tax_lots": (
        "row_no bigint, bbl string, zipcode string, unitsres string, yearbuilt string, landuse string, "
        "address string, numfloors int, bldgarea int, comarea int, assesstot bigint, xcoord int, ycoord int"
    ),
    "registrations": (
        "row_no bigint, registration_id string, boro string, block string, lot string, bbl string, "
        "registered_on date, expires_on date"
    ),
    "contacts": f"row_no bigint, contact_id bigint, {CONTACT_FIELDS_SCHEMA}",
    "violations": (
        "violationid bigint, bbl string, violation_class string, description string, inspected_on date, "
        "violation_status string, status_on date, received_at timestamp_ntz"
    ),
    "contact_updates": (
        "update_id bigint, contact_id bigint, change_kind string, changed_at timestamp_ntz, "
        f"received_at timestamp_ntz, {CONTACT_FIELDS_SCHEMA}"
    ),
    "feed_files": (
        "file_id bigint, delivery_id bigint, file_name string, received_at timestamp_ntz, file_text string"
    ),
    "match_reviews": "review_id bigint, row_no_a bigint, row_no_b bigint, same_manager boolean",
    "neighborhoods": "neighborhood_id bigint, short_label string, neighborhood string, zips array<string>",
}
