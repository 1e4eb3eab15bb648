"""Small test tables that are far dirtier than real feeds. All names, addresses and phone numbers are synthetic.

Keys are skewed: about a third of the rows share one lot, registration, name or contact. Every
nullable column contains at least one null.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
FULL_WIDTH = str.maketrans("0123456789", "０１２３４５６７８９")

ZIPS = ["10021", "10021", "10028", "11209", "11375", "13700"]
MALFORMED_ZIPS = [
    None,
    "",
    "NONE",
    "N/A",
    "-1",
    "501",
    "10021-1234",
    "10021.0",
    " 11209 ",
    "10021.0 ",
    "11375.0\n",
    "é/%",
]
UNITS = ["24", "25", "40", "40.5", "60", "100", "120", "121"]
EDGE_CASE_UNITS = [
    None,
    "",
    "NaN",
    "inf",
    "-Infinity",
    "1e999",
    "40d",
    "1,200",
    " 40 ",
    "4.000e+01",
    "-1",
    "0x1p6",
    "+.9e2",
]
NAMES = [
    f"{first} {last}"
    for first in ("Alder", "Birch", "Cedar", "Émile")
    for last in ("Realty", "Mgmt LLC", "Stone")
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "nan",
    "NONE",
    "N/A",
    "null",
    "---",
    "ALDER REALTY",
    "Alder  Realty",
    "Alder, Realty.",
    "Alder Realtz",
    f"{EM_SPACE}Birch{NO_BREAK_SPACE}Stone\x1c",
    'The "Best" \\ Co',
    "Two\r\nLines",
    "𝒜 Holdings",
    "ｚ Holdings",
    "X" * 1200,
]
ADDRESSES = [
    "1 Elm St",
    "1 ELM  ST",
    "2 Oak Ave, Suite 4",
    "3 Ash Rd\nRear entrance",
    "4 Fir Ct\rBell 2",
]
PHONES = ["212-555-0101", "(212) 555-0101", "212-555-0102", "555-0103", "000-000-0000"]
NULL_PLACEHOLDERS = [None, "", " ", "none", "NaN", "N/A", "NULL"]
VIOLATION_DESCRIPTIONS = {
    "A": "chipped tile edging",
    "B": "blocked waste pipe",
    "C": "bare wiring within reach",
}


class _DirtyDataGenerator(random.Random):
    def dirty(self, value, dirty_values, probability: float = 0.2):
        return self.choice(dirty_values) if self.random() < probability else value

    def skewed(self, count: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(count)

    def day(self, start_date: date = date(2024, 9, 1), days: int = 400) -> date | None:
        return self.dirty(start_date + timedelta(self.randrange(days)), [None], 0.05)

    def raw_key(self, lot_index: int) -> str | None:
        bbl = "{}{:05}{:04}".format(*self.pieces(lot_index))
        malformed = [
            None,
            "",
            "0",
            "unknown",
            f"{bbl}.0",
            f" {bbl}.0\t",
            f"{bbl}.00",
            f"{bbl[0]}-{bbl[1:6]}/{bbl[6:]}",
        ]
        return self.dirty(bbl, [*malformed, bbl.translate(FULL_WIDTH), f"MN{bbl[1:]}"])

    @staticmethod
    def pieces(lot_index: int) -> tuple[int, int, int]:
        return lot_index % 3 + 1, lot_index // 20 + 1, lot_index + 1

    def lot(self, row_no: int) -> dict:
        return {
            "row_no": row_no,
            "bbl": self.raw_key(self.dirty(row_no % 60, [0], 0.05)),
            "zipcode": self.dirty(self.choice(ZIPS), MALFORMED_ZIPS),
            "unitsres": self.dirty(self.choice(UNITS), EDGE_CASE_UNITS),
            "yearbuilt": self.dirty("1930", [None, "0", "c. 1930", "1931.0", "inf"]),
            "landuse": self.choice(["04", "03", "02", " 04 ", "4", "", None]),
            "address": self.dirty(f"{row_no} Elm St", [None]),
            **{
                column: self.dirty(self.randrange(9000), [None, 0, -5])
                for column in ("numfloors", "bldgarea", "comarea", "assesstot")
            },
            **{
                axis: self.dirty(self.randrange(-12, 12) * 60, [None, 2**31 - 1], 0.1)
                for axis in ("xcoord", "ycoord")
            },
        }

    def registration_id(self, index: int) -> str | None:
        return self.dirty(
            str(100 + index), [None, "", f"{100 + index} ", f"{100 + index}.0"], 0.1
        )

    def registration(self, row_no: int) -> dict:
        lot_index = self.skewed(65)
        boro, block, lot = map(str, self.pieces(lot_index))
        registered_on = self.dirty(
            date(2020, 1, 1) + timedelta(self.randrange(25) * 100),
            [None, date(2025, 12, 31)],
        )
        return {
            "row_no": row_no,
            "registration_id": self.registration_id(self.dirty(row_no % 70, [0], 0.05)),
            "boro": self.dirty(boro, [None, "MN", "bx", f"{boro}.0", f" 0{boro}"], 0.1),
            "block": self.dirty(
                block,
                [None, "", f"{block}.00", f"{block}.0\n", "999999", f"-{block}"],
                0.1,
            ),
            "lot": self.dirty(
                lot, [None, "0", f"{lot}{NO_BREAK_SPACE}", f"0000{lot}"], 0.1
            ),
            "bbl": self.raw_key(self.dirty(lot_index, [1])),
            "registered_on": registered_on,
            "expires_on": self.dirty(
                (registered_on or date(2022, 1, 1))
                + timedelta(self.choice([-3, 0, 98, 99, 350])),
                [None],
                0.1,
            ),
        }

    def contact_fields(self) -> dict:
        return {
            "registrationid": self.registration_id(self.skewed(75)),
            "contact_type": self.dirty(
                self.choice(["Agent", "HeadOfficer"]), [None, "", " AGENT ", "N/A"]
            ),
            "agent_name": self.dirty(
                NAMES[self.skewed(len(NAMES))], EDGE_CASE_NAMES, 0.3
            ),
            "business_address": self.dirty(
                f"{self.randrange(90)} Yew Ln", ADDRESSES + NULL_PLACEHOLDERS, 0.4
            ),
            "phone": self.dirty(self.choice(PHONES), NULL_PLACEHOLDERS, 0.4),
        }

    def violation(self, index: int) -> dict:
        violation_class = self.choice("ABCC")
        return {
            "violationid": self.skewed(400),
            "bbl": self.raw_key(self.skewed(65)),
            "violation_class": self.dirty(violation_class, [None, "", " c ", "I"]),
            "description": self.dirty(
                f"Found {VIOLATION_DESCRIPTIONS[violation_class]}",
                [None, "", 'Said "cold",\nagain', "drip " * 900],
            ),
            "inspected_on": self.day(),
            "violation_status": self.dirty(
                self.choice(["OPEN", "CLOSED", "DISMISSED"]),
                [None, "", " open", "Closed\t"],
            ),
            "status_on": self.day(date(2025, 3, 1), 200),
            "received_at": datetime(2021, 6, 1)
            + timedelta(days=index * 2, microseconds=index),
        }

    def update(self, index: int) -> dict:
        changed_at = datetime(2024, 12, 1) + timedelta(
            days=self.randrange(8) * 30, minutes=self.randrange(5) * 25
        )
        return {
            "update_id": index * 7 % 1009,
            "contact_id": self.dirty(self.skewed(260), [None], 0.05),
            "change_kind": self.dirty(
                self.choice(["upsert", "upsert", "delete"]), [None, "UPSERT"], 0.1
            ),
            "changed_at": self.dirty(changed_at, [None], 0.05),
            "received_at": datetime(2025, 1, 1) + timedelta(hours=index),
            **self.contact_fields(),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows + rows[::10], len(rows) + len(rows[::10]))

    def csv_text(self, rows: list[dict], header_aliases: dict[str, list[str]]) -> str:
        columns = self.sample(list(header_aliases), len(header_aliases))
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, lineterminator=self.choice(["\n", "\r\n", "\r", "\n \t\n"])
        )
        writer.writerow(
            self.dirty(
                alias := self.choice(header_aliases[column]), [f" {alias.upper()} "]
            )
            for column in columns
        )
        writer.writerows(
            [row[column] for column in columns] for row in self.sample(rows, 50)
        )
        content = self.dirty("", [BYTE_ORDER_MARK]) + buffer.getvalue()
        malformed = [
            "",
            content + '"cut off',
            content + "1," * 20,
            content.splitlines()[0],
            content + '"a"b"c',
        ]
        return self.dirty(content, malformed, 0.12)


def _generate_feed_files(
    generator: _DirtyDataGenerator, tables: dict[str, list[dict]]
) -> list[dict]:
    def generate_delivery() -> dict[str, str]:
        key_headers = generator.choice(
            [
                {"bbl": ["bbl", "boro_block_lot"]},
                {"boro": ["boro", "borough"], "block": ["block"], "lot": ["lot"]},
            ]
        )
        contact_headers = {
            "registrationid": ["registrationid", "registration_id"],
            "agent_name": [
                "agent_name",
                "name",
                "entity_name",
                "landlord (owner)",
                "ownername",
                "who",
            ],
            "contact_type": ["type", "name"],
            "business_address": ["address", "post to"],
            "phone": ["phone1", "tel"],
        }
        lot_headers = {
            "bbl": ["bbl", "borough_block_lot"],
            "zipcode": ["zip", "zipcode", "zip_code"] * 3 + ["postcode"],
            "unitsres": ["unitsres", "res. units (total)"],
            "yearbuilt": ["year_built", "built"],
            "landuse": ["landuse", "land use"],
        }
        files = {
            "hpd_contacts.csv": generator.csv_text(tables["contacts"], contact_headers),
            "hpd_registrations.csv": generator.csv_text(
                tables["registrations"],
                {"registration_id": ["registrationid"], **key_headers},
            ),
            "pluto.csv": generator.csv_text(tables["tax_lots"], lot_headers),
            "hpd_violations.csv": generator.csv_text(
                tables["violations"],
                {"violationid": ["id"], "bbl": ["bbl", "bbl", "site"]},
            ),
        }
        return {
            generator.dirty(name, [name.upper(), f"old_{name}"], 0.05): text
            for name, text in files.items()
        }

    unmatched_delivery = {
        "hpd_contacts.csv": "registrationid,name\n1,Alder Realty\n",
        "hpd_registrations.csv": "registrationid,boro,block,lot\n1,MN,1,1\n",
        "pluto.csv": "bbl,zip,unitsres\n1000010001,10021,40\n",
    }
    deliveries = [generate_delivery() for _ in range(24)]
    deliveries += [
        *deliveries[:4],
        deliveries[0],
        unmatched_delivery,
        unmatched_delivery,
        {"note.txt": "nothing yet"},
    ]
    files = [
        (delivery_id, name, text)
        for delivery_id, delivery in enumerate(deliveries)
        for name, text in delivery.items()
    ]
    return [
        {
            "file_id": file_id,
            "delivery_id": delivery_id,
            "file_name": name,
            "received_at": datetime(2025, 1, 1) + timedelta(generator.randrange(20)),
            "file_text": text,
        }
        for file_id, (delivery_id, name, text) in enumerate(
            generator.sample(files, len(files))
        )
    ]


def generate_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(seed)
    tables = {
        "tax_lots": [generator.lot(row_no) for row_no in range(90)],
        "registrations": [generator.registration(row_no) for row_no in range(160)],
        "contacts": [
            {
                "row_no": row_no * 2,
                "contact_id": generator.dirty(row_no, [None, 0, 1], 0.1),
                **generator.contact_fields(),
            }
            for row_no in generator.sample(range(240), 240)
        ],
        "violations": generator.with_copies(
            [generator.violation(index) for index in range(800)]
        ),
        "contact_updates": generator.with_copies(
            [generator.update(index) for index in range(200)]
        ),
        "match_reviews": [
            {
                "review_id": review_id,
                "row_no_a": generator.skewed(250) * 2,
                "row_no_b": generator.randrange(250) * 2,
                "same_manager": generator.choice([True, False, None]),
            }
            for review_id in range(60)
        ],
        "neighborhoods": [
            {
                "neighborhood_id": 7,
                "neighborhood": "Hill",
                "zips": ["10021", "11209", "11209", None, "99999"],
            },
            {
                "neighborhood_id": 3,
                "neighborhood": "Park",
                "zips": ["10028", "10021", "00501"],
            },
            {"neighborhood_id": 8, "neighborhood": "Park", "zips": ["13700"]},
            {"neighborhood_id": 1, "neighborhood": "Empty", "zips": []},
            {"neighborhood_id": 2, "neighborhood": "Unset", "zips": None},
        ],
    }
    return {**tables, "feed_files": _generate_feed_files(generator, tables)}
