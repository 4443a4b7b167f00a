"""Random hospital network data that meets only the hard constraints: non-null required columns and unique ids.

All data is synthetic, and much of it is deliberately dirty: orphaned foreign keys, misspelled values,
oversized and malformed strings, negative amounts, ties, and skewed keys that cover a third of a table.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests import network
from wardline.schema import BLOOD_TYPES

NAMES = [
    "Ann Quorvane",
    "ANN  QUORVANE ",
    "Bo Quórvane",
    "Cy Quo\u0301rvane",
    "Di Qu😀rvane",
]
NAMES += ["O'Test, \\ E_", "", "Ζέλμα"]
CONDITIONS = [
    "Bronchial Infection",
    "BRONCHIAL INFECTION",
    "Bronchial Infection ",
    "Vélorin",
    "VÉLORIN",
    "",
    "😀",
]
STATUSES = [
    "Admitted",
    "Admitted",
    "Discharged",
    "Discharged",
    "Critical",
    "Deceased",
    None,
]
BAD_VALUES = [
    *[
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "-",
        "1.",
        ".5",
        "1.234",
        "1e2",
        "٣",
        "-0",
        "0" * 3000 + "1",
        "9" * 3000,
    ],
    *[
        "127",
        "128",
        "-128",
        "32767",
        "32768",
        "9223372036854775808",
        "99999999.99",
        "100000000",
        "-99999999.99",
    ],
    *[
        "2023-02-29",
        "2024-02-29",
        "2024-2-9",
        "0999-12-31",
        "1000-01-01",
        "1582-10-10",
        "2024-01-01 00:00:00",
    ],
    *[
        "male",
        "Active ",
        "NULL",
        "é" * 20,
        "😀" * 21,
        "x" * 100,
        "x" * 151,
        'a"\\\t',
        None,
    ],
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{",
    "{}",
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{'full_name': 'A'}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, to be passed to `network.write_tables`."""
    return _RowGenerator(seed).tables()


class _RowGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        admission_ids = [1, *self.sample(range(2, 330), 279), -4]
        return {
            "hospitals": [self.hospital(n) for n in range(1, 7)],
            "departments": [
                network.department(n, hospital_id=self.key(6)) for n in range(1, 9)
            ],
            "doctors": [self.doctor(n) for n in range(1, 31)],
            "insurance_providers": [self.insurer(n) for n in range(1, 7)],
            "patients": [self.patient(n) for n in range(1, 71)],
            "admissions": [
                self.stay(n) | {"created_at": self.maybe(self.instant(-400))}
                for n in admission_ids
            ],
            "treatments": [self.treatment(n) for n in self.sample(range(5000), 900)],
            "billing": [
                self.bill(n) | {"bill_id": 1000 - n}
                for n in [1, *self.sample(range(2, 330), 200)]
            ],
            "audit_log": [self.audit_entry(n) for n in range(5, 300)],
            "admission_changes": self.delivered(
                [self.change(n) for n in self.sample(range(2000), 500)]
            ),
            "bill_submissions": self.delivered(
                [self.submission(n) for n in self.sample(range(2000), 400)]
            ),
            "intake_records": self.delivered(
                [self.request(n) for n in self.sample(range(5000), 1200)]
            ),
        }

    def key(self, max_id: int) -> int:
        """Return a skewed foreign key: 1 a third of the time, and occasionally a nonexistent id."""
        return (
            1 if self.random() < 1 / 3 else self.rarely(9999, self.randint(1, max_id))
        )

    def rarely(self, rare_value: object, default: object):
        return rare_value if self.random() < 0.04 else default

    def maybe(self, value: object):
        return None if self.random() < 0.2 else value

    def day(self) -> date:
        base_date = self.choice(
            [
                date(2020, 12, 20),
                date(2022, 12, 10),
                date(2023, 12, 1),
                date(2025, 6, 1),
            ]
        )
        return base_date + timedelta(
            days=self.choice([0, 1, 30, 31, 90, 91, self.randint(0, 70)])
        )

    def instant(self, min_offset_days: int = 0) -> datetime:
        hours = self.choice([0, 336, self.randint(24 * min_offset_days, 900)])
        return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(
            hours=hours, microseconds=self.choice([0, 0, 1, -1])
        )

    def amount(self, scale: int) -> Decimal:
        return (
            Decimal(
                self.choice(
                    [
                        0,
                        100,
                        -5,
                        scale * 100,
                        *(self.randint(1, scale * 400) for _ in range(4)),
                    ]
                )
            )
            / 100
        )

    def delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 40
        return self.sample(with_duplicates, len(with_duplicates))

    def hospital(self, n: int) -> dict:
        hospital_type = "public" if n == 6 else "Private"
        return network.hospital(
            n, hospital_name=f"Hospital {n % 4}", bed_capacity=n - 2, type=hospital_type
        )

    def insurer(self, n: int) -> dict:
        return network.insurer(
            n,
            coverage_type=["Basic", "Premium", "basic"][n % 3],
            provider_name=f"Plan {n % 2}",
        )

    def doctor(self, n: int) -> dict:
        return network.doctor(
            n,
            hospital_id=1 if n == 1 else self.key(6),
            department_id=self.key(8),
            full_name=self.choice(NAMES),
            specialization=self.choice(["Heart", "heart", "Bone"]),
            years_exp=self.choice([-128, 0, 1, 1, 8, 15, 22, 29, 7, 14, 28, 127]),
            contact_email=self.choice(["d", "D"])
            + f"{self.randint(1, 90)}@staff.example",
            status=self.maybe("Resigned"),
        )

    def patient(self, n: int) -> dict:
        dobs = [
            "2007-06-30",
            "2007-07-01",
            "1959-06-30",
            "1959-07-01",
            "1980-02-29",
            "2026-06-29",
            "2027-07-01",
        ]
        return network.patient(
            n,
            full_name=self.choice([*NAMES, f"Patient {n}", f"Patient {n}"]),
            dob=self.choice([*dobs, "1990-01-01", "1991-01-01"]),
            blood_type=self.rarely("ab+", self.choice(BLOOD_TYPES)),
            contact_phone=self.maybe(
                self.choice(
                    ["", "00-0", "+1 (0) 2", "102", "0102", "٣", str(n) * 4, "7" * 21]
                )
            ),
            contact_email=self.maybe(
                self.choice(
                    ["", " ", f"P{n // 2}@Post.example ", f"p{n // 2}@post.example"]
                )
            ),
            created_at=self.maybe(self.instant()),
        )

    def stay(self, n: int) -> dict:
        admission_date = self.day()
        return network.stay(
            n,
            patient_id=self.key(60),
            hospital_id=self.key(5),
            doctor_id=self.key(28),
            department_id=self.key(8),
            admission_date=admission_date,
            discharge_date=self.maybe(
                admission_date + timedelta(days=self.choice([-2, 0, 0, 1, 5, 30, 60]))
            ),
            admission_type=self.rarely(
                "emergency", self.choice(["Emergency", "Elective", "Urgent"])
            ),
            medical_condition=self.choice(
                [*CONDITIONS, f"{n} " + "é" * 90, f"{n} " + "→" * 90]
            ),
            test_results=self.maybe(
                self.choice(["Normal", "Normal", "Abnormal", "Inconclusive"])
            ),
            status=self.rarely("critical", self.choice(STATUSES)),
        )

    def treatment(self, n: int) -> dict:
        return network.treatment(
            n,
            self.key(330),
            self.choice([5, 5, -1000, 2000, self.amount(500)]),
            treatment_name=self.choice(["Scan", "scan", "Röntgen 😀", ""]),
            medication=self.choice([None, None, "(none)", "Salve"]),
            treatment_date=self.choice([date(2023, 1, 1), self.day()]),
            outcome=self.rarely(
                "failed", self.choice(["Successful", "Ongoing", "Failed", "Referred"])
            ),
        )

    def bill(self, admission_id: int | None) -> dict:
        return network.bill(
            admission_id,
            self.rarely("9999999999.99", self.amount(5000)),
            provider_id=self.maybe(self.key(5)),
            insurance_covered=self.maybe(self.amount(1000)),
            patient_paid=self.maybe(self.amount(1000)),
            payment_status=self.rarely(
                "paid",
                self.choice(["Paid", "Pending", "Partially Paid", "Rejected", None]),
            ),
            payment_date=self.maybe(self.day()),
        )

    def audit_entry(self, n: int) -> dict:
        note = 'Status changed from "{}" to "{}"'.format(
            *self.choices(["Admitted", "Critical", "", "a\nb"], k=2)
        )
        return {
            "log_id": n,
            "table_name": self.rarely("admissions", "Admissions"),
            "operation": self.choice(
                ["INSERT", "UPDATE", "UPDATE", "DELETE", "update"]
            ),
            "record_id": self.key(330),
            "changed_at": self.maybe(self.instant(-60)),
            "notes": self.maybe(self.choice([note, note + " for 1", " " + note])),
        }

    def change(self, n: int) -> dict:
        changed_at = self.instant()
        return network.change(
            n,
            self.rarely(
                "delete",
                self.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]),
            ),
            self.stay(self.key(360)),
            old_status=self.choice(STATUSES),
            changed_by=self.maybe("clerk"),
            changed_at=changed_at,
            received_at=changed_at
            + timedelta(hours=1, microseconds=self.choice([-1, 0, 1])),
        )

    def submission(self, n: int) -> dict:
        bill = self.bill(self.rarely(None, self.key(120)))
        total = self.rarely(None, bill["total_amount"])
        overrides = {
            "batch_id": self.randint(1, 300),
            "total_amount": total,
            "submitted_at": self.instant(),
        }
        return network.submission(n, None) | bill | overrides

    def request(self, n: int) -> dict:
        factories = dict(
            patients=self.patient,
            admissions=self.stay,
            treatments=self.treatment,
            doctors=self.doctor,
        )
        target = self.choice(list(factories))
        fields = {
            name: value
            for name, value in factories[target](n).items()
            if self.random() > 0.03
        }
        if self.random() < 0.2:
            fields.pop("status", None)
        if self.random() < 0.6:
            fields[self.choice(list(fields))] = self.choice(BAD_VALUES)
        record = network.request(
            n, self.rarely(self.choice([None, "Patients"]), target), fields
        )
        payload = json.dumps(
            json.loads(record["payload"]), ensure_ascii=n % 2 == 0, indent=n % 3 or None
        )
        return record | {
            "payload": self.rarely(self.choice(BAD_PAYLOADS), payload),
            "received_at": self.instant(),
        }
