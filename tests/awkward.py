"""Random tables full of edge cases: ties, boundary values, orphaned keys and adversarial text.

All names, addresses, passwords and corrupted extract lines are synthetic test data.
"""

import random
from datetime import date, timedelta, timezone

from reelmart.sources.tables import EDITABLE_COLUMNS
from tests.data import at

TEXTS = [
    *[
        "",
        " ",
        "NA",
        "NULL",
        "null",
        "\\N",
        "\\",
        "a\\nb",
        "a\\\\tb",
        "#hash",
        " padded ",
    ],
    *[
        "tab\there",
        "line\nbreak",
        "cr\rcr\r\nlf",
        'say "hi"',
        '"',
        "a, b",
        "{braces}",
        "\x0b",
    ],
    *["ÉLAN", "élan", "🎬", "ｚ", "海の灯", "plain"],
]
NAMES = [
    "ANN",
    "ann",
    "LEE-SMITH",
    "D'ARC",
    "J.R.",
    "3RD",
    "ÉMILE",
    "VAN ØST",
    "",
    "🎬",
    "ｚ",
]
NUMBERS = [
    "",
    "007",
    " 42 ",
    "+7",
    "-7",
    "4 2",
    "AB1",
    "1.5",
    "٤٢",
    "42\n",
    "9" * 19,
    "9" * 18,
]
WORDS = "Vault alarm GHOSTS ghost sheriff canyon cattle stubborn Tailor's the 35mm ÉLAN".split()
AMOUNTS = ["0.00", "0.99", "2.99", "2.99", "4.99", "-4.99", "999.99"]
EMAILS = [
    None,
    None,
    "",
    " ",
    "a@example.com",
    " A@Example.com ",
    "É@example.com",
    "é@example.com",
]

_BASE_TIMESTAMPS = [
    *[
        "2021-12-31 23:00",
        "2022-01-01",
        "2022-03-01",
        "2022-03-13 10:00",
        "2022-03-31 23:30",
    ],
    *[
        "2022-05-02",
        "2022-06-01",
        "2022-07-01",
        "2022-07-31",
        "2022-08-01",
        "2026-01-01",
    ],
]
_TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 0, 60, 119, 120, 240, 1800, 3600, 43_200, 86_400)
]
_BAD_FIELDS = [
    *[
        "",
        "\\N",
        "\\\\N",
        " 1",
        "1 ",
        "+1",
        "-1",
        "1.",
        "1.5",
        "1.234",
        "1e2",
        "4,99",
        "100.00",
    ],
    *[
        "1000.00",
        "32768",
        "2147483648",
        "9" * 20,
        "0" * 30 + "1",
        "1900",
        "1901",
        "2155",
        "2156",
    ],
    *[
        "t",
        "true",
        "X",
        "pg",
        "2022-02-30",
        "0000-01-01",
        "2022-1-1",
        "2022-02-30 10:00:00+00",
    ],
    *[
        "2022-01-01 24:00:00+00",
        "2022-01-01 10:00:60+00",
        "2022-01-01 10:00:00+16",
        "1\\n",
    ],
    *[
        "2022-01-01 10:00:00",
        "2022-01-01 10:00:00.1234567+00",
        "2022-01-01 10:00:00+01:00",
    ],
]
_RAW_TEXTS = [
    "",
    "plain",
    "\\\\N",
    "a\\\\nb",
    "a\\tb\\nc\\rd",
    "\\\\\\t",
    "\\x\\",
    "\\Nb",
    "🎬",
]
_RAW_LISTS = [
    *[
        "\\N",
        "{}",
        "{a}",
        "{a,a}",
        '{NULL,"NULL",""}',
        '{"b c","x\\\\"y","p\\\\\\\\q"}',
        "{NULLs}",
    ],
    *[
        '{"a\\tb"}',
        '{"a,b","{c}"}',
        "{a",
        "{a,}",
        "{,}",
        "{a b}",
        '{"a"b}',
        "{null}",
        "{{a}}",
    ],
]


class EdgeCaseGenerator(random.Random):
    """Generates random rows for each file in a data folder."""

    def files(self) -> dict[str, list[dict]]:
        return {
            "lookup": self.lookup(),
            "staff": [self.employee(staff_id) for staff_id in range(1, 5)],
            "address": [
                self.address(address_id)
                for address_id in self.sample(range(-2, 20), 18)
            ],
            "customer_account": [
                self.customer(customer_id) for customer_id in range(1, 16)
            ],
            "actor": [
                self.person() | {"actor_id": actor_id} for actor_id in range(1, 13)
            ],
            "film": [self.film(film_id) for film_id in range(1, 16)],
            "film_link": self.links(),
            "inventory": [
                {"film_id": self.id(16), "store_id": self.id(5)} for _ in range(25)
            ],
            "rental": [self.rental() for _ in range(300)],
            "payment": self.with_repeats(self.payments()),
            "change_request": self.with_repeats(
                [self.request(change_id) for change_id in range(200)]
            ),
            "extract_line": self.with_repeats([self.line() for _ in range(500)]),
        }

    def id(self, max_id: int) -> int:
        """Return a random id up to `max_id`, skewed by forcing a third of the draws to 1."""
        return 1 if self.random() < 1 / 3 else self.randint(1, max_id)

    def maybe(self, value: object, probability: float = 0.85) -> object:
        return value if self.random() < probability else None

    def instant(self):
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return at(self.choice(_BASE_TIMESTAMPS)) + self.choice(_TIME_OFFSETS) + jitter

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows[:20], k=25)
        return self.sample(rows, len(rows))

    def lookup(self) -> list[dict]:
        return [
            {
                "lookup_id": lookup_id,
                "kind": kind,
                "name": self.choice(
                    TEXTS if kind != "category" else ["A", "A", "B, c", ""]
                ),
                "country_id": self.maybe(self.id(5)),
                "manager_staff_id": self.maybe(self.id(5)),
                "address_id": self.maybe(self.id(20)),
            }
            for kind in ("country", "city", "language", "category", "store", "film")
            for lookup_id in range(1, 5)
        ]

    def person(self) -> dict:
        return {
            "first_name": self.choice(NAMES),
            "last_name": self.choice(NAMES),
            "email": self.choice(EMAILS),
            "address_id": self.randint(1, 21),
            "store_id": self.id(5),
            "last_update": self.instant(),
        }

    def employee(self, staff_id: int) -> dict:
        picture = self.choice([None, b"", self.randbytes(20)])
        return self.person() | {
            "staff_id": staff_id,
            "password": self.maybe("x"),
            "picture": picture,
        }

    def customer(self, customer_id: int) -> dict:
        return self.person() | {
            "customer_id": customer_id,
            "activebool": self.random() < 0.8,
            "create_date": self.choice(
                [date(1, 1, 1), date(1582, 10, 10), date(2022, 2, 14)]
            ),
            "last_update": self.maybe(self.instant()),
            "active": self.choice([None, 0, 1]),
        }

    def address(self, address_id: int) -> dict:
        return {
            "address_id": address_id,
            "address": self.choice(TEXTS),
            "address2": self.maybe(self.choice(TEXTS), 0.5),
            "district": self.choice(TEXTS[:4]),
            "city_id": self.id(5),
            "postal_code": self.maybe(self.choice(NUMBERS)),
            "phone": self.choice(NUMBERS),
        }

    def film(self, film_id: int) -> dict:
        description = " ".join(self.choices(WORDS, k=12))
        return {
            "film_id": film_id,
            "title": self.choice([*WORDS[:4], *TEXTS[-6:], ""]),
            "description": self.choice(
                [None, description, description, self.choice(TEXTS)]
            ),
            "release_year": self.choice([None, 1900, 1901, 2155, 2156]),
            "language_id": self.id(5),
            "original_language_id": self.maybe(self.id(5), 0.3),
            "rental_duration": self.choice([0, 1, 1, 3]),
            "rental_rate": self.choice(AMOUNTS[:-1]),
            "length": self.maybe(90),
            "replacement_cost": self.choice(AMOUNTS),
            "rating": self.choice([None, "G", "R", "X", ""]),
            "last_update": self.instant(),
            "special_features": self.maybe(
                self.choices([None, *TEXTS], k=self.randint(0, 5))
            ),
            "fulltext": self.choice(TEXTS),
        }

    def links(self) -> list[dict]:
        links = {(self.id(16), "actor", self.randint(-1, 13)) for _ in range(35)}
        links |= {(self.id(16), "category", self.id(5)) for _ in range(25)}
        links.add((1, "studio", 1))
        return [
            dict(zip(("film_id", "kind", "linked_id"), link)) for link in sorted(links)
        ]

    def rental(self) -> dict:
        rental_date = self.instant()
        duration = timedelta(hours=self.choice([-24, 0, 1, 24, 36, 72, 216, 2000]))
        return_date = self.choice(
            [None, rental_date + duration, rental_date + duration, self.instant()]
        )
        return {
            "rental_date": rental_date,
            "inventory_id": self.id(26),
            "customer_id": self.id(12) if self.random() < 0.95 else 99,
            "return_date": return_date,
            "staff_id": self.choice([1, 1, 1, 5]),
            "last_update": at(self.choice(_BASE_TIMESTAMPS[:3])),
        }

    def payment(self) -> dict:
        return {
            "payment_id": self.id(150),
            "customer_id": self.id(13) if self.random() < 0.95 else 99,
            "staff_id": self.id(5),
            "rental_id": self.id(310),
            "amount": (
                self.choice(AMOUNTS[:-1]) if self.random() < 0.99 else AMOUNTS[-1]
            ),
            "payment_date": self.instant(),
        }

    def payments(self) -> list[dict]:
        rows = [self.payment() for _ in range(500)]
        return list(
            {(row["payment_id"], row["payment_date"]): row for row in rows}.values()
        )

    def request(self, change_id: int) -> dict:
        values = {
            name: self.maybe(value)
            for name, value in self.customer(self.id(17)).items()
        }
        columns = [*EDITABLE_COLUMNS, "customer_id", "last_update", None]
        return values | {
            "change_id": change_id,
            "kind": self.choice(
                ["insert", "update", "update", "update", "delete", "rekey", "?"]
            ),
            "changed_at": at(self.choice(_BASE_TIMESTAMPS)),
            "set_columns": self.sample(columns, self.randint(0, len(columns))),
            "address_id": self.maybe(self.id(2)),
            "film_id": self.maybe(self.id(16)),
            "new_film_id": self.maybe(self.randint(12, 30)),
        }

    def line(self) -> dict:
        file_name, fields = self.choice(
            [
                ("rental.csv", [self.id(310), *self.rental().values()]),
                (
                    f"payment_p2022_0{self.randint(1, 8)}.csv",
                    list(self.payment().values()),
                ),
                ("customer.csv", self.customer_fields()),
                ("film.csv", self.film_fields()),
            ]
        )
        fields = [self.written(value) for value in fields]
        while self.random() < 0.4:
            fields[self.randrange(len(fields))] = self.choice(_BAD_FIELDS)
        line = "\t".join(fields)
        if self.random() < 0.1:
            line = self.choice(["", line + "\t", line[:10]])
        return {
            "file_name": self.maybe(file_name, 0.97) or f"{file_name}.bak",
            "line": line,
        }

    def customer_fields(self) -> list:
        first_name, last_name, email = self.choices(_RAW_TEXTS, k=3)
        last_update = self.maybe(at(self.choice(_BASE_TIMESTAMPS[:3])), 0.7)
        contact = [first_name, last_name, self.maybe(email), self.id(21)]
        return [self.id(18), 1, *contact, "f", "0001-01-01", last_update, 0]

    def film_fields(self) -> list:
        title, description, fulltext = self.choices(_RAW_TEXTS, k=3)
        attributes = [
            self.maybe(2006),
            1,
            None,
            3,
            "4.9",
            self.maybe(90),
            "20",
            self.maybe("PG-13"),
        ]
        return [
            1,
            title,
            description,
            *attributes,
            self.instant(),
            self.choice(_RAW_LISTS),
            fulltext,
        ]

    def written(self, value: object) -> str:
        if hasattr(value, "astimezone"):
            offset = timezone(timedelta(hours=self.choice([0, 1, -5, 15])))
            return value.astimezone(offset).isoformat(" ").removesuffix(":00")
        return "\\N" if value is None else str(value)
