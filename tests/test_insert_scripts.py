"""Test INSERT scripts: lossless round trips, hand-written scripts and malformed input."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest

from tests.compare import collect_as_dict, rows
from tests.network import bill, patient, stay, treatment
from tests.stops import stopping
from wardline import read_tables
from wardline.changes.scripts import REJECTED_STATEMENTS, KEY_CONFLICT_REASON
from wardline.errors import IntegrityError
from wardline.plans.load import (
    apply_scripts,
    database_load,
    export_scripts,
    load_scripts,
)
from wardline.schema import BILLING, PATIENTS, STORED_TABLES
from wardline.sources.insert_scripts import (
    read_statements,
    write_numbered_scripts,
    write_scripts,
)

INSERT_ADMISSION_SQL = (
    "INSERT INTO admissions (patient_id, hospital_id, doctor_id, department_id, admission_date, admission_type,"
    " room_number, medical_condition) VALUES ({}, 1, 1, 1, CURDATE(), 'Urgent', 5, 'Gout');\n"
)
INSERT_BILL_SQL = "INSERT INTO billing (admission_id, total_amount) VALUES {};\n"


@pytest.fixture
def load(spark, tmp_path, output_dir):
    def write_and_load_scripts(*scripts: str, **options):
        scripts_dir = tmp_path / "scripts"
        scripts_dir.mkdir(exist_ok=True)
        for index, script in enumerate(scripts):
            (scripts_dir / f"{index}.sql").write_bytes(script.encode())
        return load_scripts(
            spark, str(scripts_dir), output_dir, **options
        ), read_tables(spark, output_dir)

    return write_and_load_scripts


def test_round_trip_preserves_all_tables(spark, awkward_dir, tmp_path, output_dir):
    export_scripts(spark, awkward_dir, str(tmp_path / "scripts"))
    assert load_scripts(spark, str(tmp_path / "scripts"), output_dir).isEmpty()
    for table in STORED_TABLES:
        assert rows(read_tables(spark, output_dir)[table]) == rows(
            read_tables(spark, awkward_dir)[table]
        )


def test_special_characters_round_trip_across_file_splits(
    spark, tables_of, tmp_path, output_dir, configure
):
    # These synthetic strings deliberately resemble SQL fragments.
    tokens = [
        "'",
        "''",
        "\\",
        "\\n",
        "\n",
        "\r",
        "\0",
        "\x1a",
        "\u2028",
        ";",
        ";\n",
        "--",
        "#",
        "/*",
        "*/",
        "),(",
        " ",
    ]
    tokens += [
        "NULL",
        "DEFAULT",
        "$1",
        "%",
        "_",
        '"',
        "é",
        "😀",
        "n",
        "INSERT INTO patients VALUES (1);",
        "\ufeff",
    ]
    rng = Random(0)
    texts = [
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=6)) for _ in range(400)),
        "a'\\" * 100_000,
    ]
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 120_001, tzinfo=UTC)
    patients = [
        patient(n, full_name=text, dob="1000-01-01", created_at=timestamp)
        for n, text in enumerate(texts)
    ]
    original_df = tables_of(patients=patients).patients
    write_scripts(
        original_df, PATIENTS, str(tmp_path / "scripts"), rows_per_statement=7
    )
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    assert load_scripts(spark, str(tmp_path / "scripts"), output_dir).isEmpty()
    assert rows(read_tables(spark, output_dir).patients) == rows(original_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_hand_written_scripts_get_defaults_and_ids_in_script_order(load, line_end):
    first_script = """\ufeffUSE network;
        -- It's a comment; it even ends like a statement;
        INSERT INTO Billing (total_amount, `Admission_Id`) VALUES
        (12.5,  30), (-3, 20),   # two on a line
        /* a block */
        ('7.00', 10);  insert into network.`billing`(admission_id,total_amount,patient_paid,payment_status)
        values (40, 1, null, DEFAULT);
    """
    second_script = "INSERT INTO billing (admission_id, total_amount) VALUES (5, 0);\n"
    second_script += "INSERT INTO departments VALUES (4, 1, 'St. Ann''s \\\"A\\\"', -1)"
    errors_df, tables = load(first_script.replace("\n", line_end), second_script)
    assert errors_df.isEmpty()
    assert rows(
        tables.billing,
        "bill_id",
        "admission_id",
        "total_amount",
        "patient_paid",
        "payment_status",
    ) == [
        (1, 30, Decimal("12.50"), 0, "Pending"),
        (2, 20, -3, 0, "Pending"),
        (3, 10, 7, 0, "Pending"),
        (4, 40, 1, None, "Pending"),
        (5, 5, 0, 0, "Pending"),
    ]
    assert rows(tables.departments) == [(4, 1, 'St. Ann\'s "A"', -1)]


def test_ids_follow_script_order_across_partitions(load, configure, tiny_slices):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    statements = (
        f"INSERT INTO billing (admission_id) VALUES ({-n}), ({-n - 1});\n"
        for n in range(1, 400, 2)
    )
    _, tables = load("".join(statements))
    assert collect_as_dict(tables.billing, "bill_id", "admission_id") == {
        n: -n for n in range(1, 401)
    }


def test_reports_parse_errors_and_loads_valid_rows(load):
    # Everything after the first row is intentionally invalid.
    errors_df, tables = load(
        "INSERT INTO patients (full_name, dob) VALUES ('Good', '1990-01-01'), ('Bad day', '1990-02-30'), ('Short');\n"
        "INSERT INTO patients (full_name, dob) VALUES ('Part of a day', '1990'), (word, '1990-01-01');\n"
        "INSERT INTO patients (full_name, shoe_size) VALUES ('Odd column', 40);\n"
        "INSERT INTO patients (full_name) VALUES ('Never closed);\n"
        "INSERT INTO patients (full_name) VALUES ('No comma') ('between rows');\n"
        "INSERT INTO visitors (full_name) VALUES ('No such table');\n"
        "DROP TABLE patients;\n"
    )
    assert rows(tables.patients, "patient_id", "full_name", "dob") == [
        (1, "Good", date(1990, 1, 1))
    ]
    assert [reasons for (reasons,) in rows(errors_df, "reasons")] == [
        ["dob: type"],
        ["dob: type"],
        ["full_name: type"],
        *[["not a readable INSERT"]] * 3,
        ["unknown or repeated column"],
        ["unknown table"],
        ["wrong number of values"],
    ]


def test_each_file_is_split_on_its_own_line_endings(spark, tmp_path):
    for name, line_end in (("a.sql", "\n"), ("b.sql", "\r\n")):
        (tmp_path / name).write_bytes(
            INSERT_BILL_SQL.format("(1, 1)").replace("\n", line_end).encode() * 50
        )
    assert (
        read_statements(spark, str(tmp_path))
        .select("file", "record")
        .distinct()
        .count()
        == 100
    )


def test_append_enforces_constraints_and_writes_audit_log(
    spark, folder_of, output_dir, load
):
    database_load(
        spark, folder_of(admissions=[stay(1)], treatments=[treatment(1, 1)]), output_dir
    )
    with pytest.raises(IntegrityError, match="less than sum of treatment costs"):
        load(INSERT_BILL_SQL.format("(1, 9)"), append=True)
    _, tables = load(
        INSERT_BILL_SQL.format("(2, 0), (1, 10)") + INSERT_ADMISSION_SQL.format(1),
        append=True,
    )
    assert collect_as_dict(tables.billing, "bill_id", "admission_id") == {1: 2, 2: 1}
    assert rows(tables.audit_log, "operation", "record_id") == [("INSERT", 2)]


def test_numbered_statements_apply_atomically_in_order_exactly_once(
    spark, folder_of, tmp_path, output_dir
):
    input_dir = folder_of(
        admissions=[stay(n) for n in (1, 2, 3, 4)],
        treatments=[treatment(1, 1)],
        billing=[bill(4)],
    )
    bills = {6: "(3, 1)", 5: "(3, 1), (3, 1)", 4: "(4, 1)"}
    bills |= {3: "(2, 1), (3, 1)", 2: "(5, 1), (2, 1)", 1: "(1, 9), (2, 1)"}
    statements = [
        *((n, INSERT_BILL_SQL.format(values)) for n, values in bills.items()),
        (1, INSERT_ADMISSION_SQL.format(9)),
        (2, INSERT_ADMISSION_SQL.format(1)),
    ]
    scripts_dir = tmp_path / "scripts"
    scripts_dir.mkdir()
    (scripts_dir / "a.sql").write_text(
        "".join(f"-- statement {n}\n{sql}" for n, sql in statements)
    )
    (scripts_dir / "b.sql").write_text(
        "DROP TABLE billing;\n" + INSERT_BILL_SQL.format("(1, 50)")
    )
    with stopping(after_versions=0):
        apply_scripts(spark, input_dir, str(scripts_dir), output_dir)
    for _ in range(2):
        assert rows(
            apply_scripts(
                spark, input_dir, str(scripts_dir), output_dir, run_date="2026-02-03"
            )
        ) == [
            ("admissions", 1, 1, False, None, 0),
            ("admissions", 2, 1, True, 5, 1),
            ("billing", 1, 2, False, None, 0),
            ("billing", 2, 2, True, 5, 0),
            ("billing", 3, 2, False, None, 0),
            ("billing", 4, 1, False, None, 0),
            ("billing", 5, 2, False, None, 0),
            ("billing", 6, 1, True, 7, 0),
        ]
    tables = read_tables(spark, output_dir)
    assert collect_as_dict(tables.billing, "bill_id", "admission_id") == {
        4: 4,
        5: 5,
        6: 2,
        7: 3,
    }
    assert rows(tables.admissions, "admission_id", "admission_date", "status")[-1] == (
        5,
        date(2026, 2, 3),
        "Admitted",
    )
    assert rows(tables.audit_log, "record_id", "changed_at") == [
        (5, datetime(2026, 2, 3, tzinfo=UTC))
    ]
    assert rows(tables[REJECTED_STATEMENTS], "table", "statement_no", "reasons") == [
        ("admissions", 1, ["patient_id: orphan"]),
        ("billing", 1, ["total_amount: below treatment cost"]),
        ("billing", 3, [KEY_CONFLICT_REASON]),
        ("billing", 4, ["admission_id: duplicate"]),
        ("billing", 5, ["admission_id: duplicate"]),
        ("billing", None, ["no number"]),
        (None, None, ["not a readable INSERT"]),
    ]


def test_long_statement_is_split_into_parts_and_applied_atomically(
    spark, folder_of, tmp_path, output_dir
):
    input_dir = folder_of(admissions=[stay(n) for n in range(1200)])
    scripts_dir = str(tmp_path / "scripts")
    bills_df = spark.range(1200).selectExpr(
        "7L as batch", "id as admission_id", "id as total_amount"
    )
    write_numbered_scripts(bills_df, BILLING, "batch", "admission_id", scripts_dir)
    assert rows(read_statements(spark, scripts_dir), "statement_no", "part") == [
        (7, 1),
        (7, 2),
        (7, 3),
    ]
    assert rows(apply_scripts(spark, input_dir, scripts_dir, output_dir)) == [
        ("billing", 7, 1200, True, 1, 0)
    ]
    assert (
        read_tables(spark, output_dir)
        .billing.where("bill_id != admission_id + 1")
        .isEmpty()
    )


def test_malformed_part_rejects_entire_statement(spark, folder_of, tmp_path):
    # The second part is intentionally truncated.
    parts = (
        f"-- statement 1 part {n}\n{INSERT_BILL_SQL.format(values)}"
        for n, values in enumerate(["(1, 5)", "(2, "])
    )
    (tmp_path / "script.sql").write_text("".join(parts))
    results_df = apply_scripts(
        spark, folder_of(admissions=[stay(1), stay(2)]), str(tmp_path / "script.sql")
    )
    assert rows(results_df, "statement_no", "committed") == [(1, False)]
