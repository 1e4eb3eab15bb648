"""Definitions of the four input feeds and the accepted header aliases for their columns."""

import re
from collections.abc import Sequence
from dataclasses import dataclass


def deduplicate_headers(headers: list[str]) -> list[str]:
    """Lowercase and trim headers, appending underscores to duplicates. The first occurrence keeps its name."""
    normalized = [header.lower().strip() or "_" for header in headers]
    unique_names: list[str] = []
    for name in normalized:
        reserved_names = {*unique_names, *normalized} if name in unique_names else ()
        while name in reserved_names:
            name += "_"
        unique_names.append(name)
    return unique_names


@dataclass(frozen=True)
class ColumnSpec:
    """A logical column used by the jobs, named after its first alias.

    Resolves to the first alias present. A composite alias like 'boro+block+lot' requires all of its parts.
    If no alias is present, the first header containing a match for the `fallback` regex is used. If no
    header matches either, every row gets the value `default`.
    """

    aliases: tuple[str, ...]
    fallback: str | None = None
    default: str | None = None

    @property
    def name(self) -> str:
        return self.aliases[0]

    @property
    def choices(self) -> list[list[str]]:
        return [alias.split("+") for alias in self.aliases]

    def resolve(self, headers: Sequence[str]) -> list[str]:
        """Return the normalized headers that map to this column, or an empty list if none match."""
        fallback_matches = [
            [header]
            for header in headers
            if self.fallback and re.search(self.fallback, header)
        ]
        return next(
            (
                parts
                for parts in self.choices + fallback_matches
                if set(parts) <= set(headers)
            ),
            [],
        )


# Accepted headers, in order of preference.
LOT_KEY = ColumnSpec(("bbl", "borough_block_lot", "boro_block_lot"))
LOT_KEY_PARTS = ColumnSpec(("boro+block+lot", "borough+block+lot"))
ZIPCODE = ColumnSpec(("zipcode", "zip", "zip_code"))
UNITS = ColumnSpec(
    ("unitsres", "units_res", "residential_units"), fallback="(?s)units.*res|res.*units"
)
YEAR_BUILT = ColumnSpec(("yearbuilt", "year_built"))
LAND_USE = ColumnSpec(("landuse", "land_use"))
REGISTRATION_ID = ColumnSpec(("registrationid", "registration_id"))
AGENT = ColumnSpec(
    (
        "managing_agent",
        "managingagent",
        "agent_name",
        "agentname",
        "contact_name",
        "ownername",
        "owner_name",
        "ownercorpname",
        "corporateownername",
        "registrant_name",
        "business_name",
        "company_name",
        "name",
        "entity_name",
    ),
    fallback="name|owner|agent|entity|company",
)
ADDRESS = ColumnSpec(
    (
        "mailing_address",
        "mailingaddress",
        "businessaddress",
        "business_address",
        "address",
        "contact_address",
        "streetaddress",
        "street_address",
    ),
    default="",
)
PHONE = ColumnSpec(
    (
        "phone",
        "phone1",
        "businessphone",
        "business_phone",
        "contact_phone",
        "phonenumber",
        "phone_number",
    ),
    default="",
)


@dataclass(frozen=True)
class Feed:
    """An input feed: its table name, file name, ingestion row limit, and required and optional columns.

    `LOT_KEY` is also satisfied by `LOT_KEY_PARTS`, which takes precedence when both are present.
    """

    table: str
    file_name: str
    row_cap: int
    required_roles: tuple[ColumnSpec, ...] = ()
    optional_roles: tuple[ColumnSpec, ...] = ()
    required: bool = True

    @property
    def roles(self) -> tuple[ColumnSpec, ...]:
        return self.required_roles + self.optional_roles


CONTACTS = Feed(
    "contacts", "hpd_contacts.csv", 800_000, (REGISTRATION_ID, AGENT), (ADDRESS, PHONE)
)
REGISTRATIONS = Feed(
    "registrations", "hpd_registrations.csv", 300_000, (REGISTRATION_ID, LOT_KEY)
)
LOTS = Feed(
    "tax_lots",
    "pluto.csv",
    1_200_000,
    (LOT_KEY, ZIPCODE, UNITS),
    (YEAR_BUILT, LAND_USE),
)
VIOLATIONS = Feed(
    "violations",
    "hpd_violations.csv",
    1_200_000,
    optional_roles=(LOT_KEY,),
    required=False,
)

FEEDS = (CONTACTS, REGISTRATIONS, LOTS, VIOLATIONS)
FILE_NAMES = [feed.file_name for feed in FEEDS]
REQUIRED_FILE_NAMES = [feed.file_name for feed in FEEDS if feed.required]

# Used in report notes: the prefix for a file digest and the placeholder for a missing file.
DIGEST_PREFIX = "sha256:"
MISSING_OPTIONAL_MARKER = "MISSING (optional)"
