"""Row builders for small hospital network test datasets. All people, places and contact details are fictional."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.schema import DECLARED_TABLES

NOON = datetime(2025, 7, 1, 12, tzinfo=UTC)


def hospital(hospital_id: int, **values) -> dict:
    defaults = {
        "hospital_name": f"Hospital {hospital_id}",
        "city": "Testville",
        "state": "Testshire",
    }
    return {
        "hospital_id": hospital_id,
        **defaults,
        "type": "Public",
        "bed_capacity": 10,
        "established_yr": 1950,
    } | values


def department(department_id: int, **values) -> dict:
    return {
        "department_id": department_id,
        "hospital_id": 1,
        "dept_name": "Ward",
        "floor_number": 1,
    } | values


def doctor(doctor_id: int, **values) -> dict:
    return {
        "doctor_id": doctor_id,
        "hospital_id": 1,
        "department_id": 1,
        "full_name": f"D{doctor_id}",
        "specialization": "General",
        "years_exp": 5,
        "contact_email": f"doctor{doctor_id}@staff.example",
        "joining_date": "2015-01-01",
        "status": "Active",
    } | values


def insurer(provider_id: int, **values) -> dict:
    defaults = {
        "provider_name": f"Insurer {provider_id}",
        "coverage_type": "Standard",
        "max_coverage": 1000,
    }
    return {"provider_id": provider_id} | defaults | values


def patient(patient_id: int, **values) -> dict:
    defaults = {
        "full_name": f"Patient {patient_id}",
        "dob": "1980-01-01",
        "gender": "Other",
        "blood_type": "O+",
    }
    return {"patient_id": patient_id} | defaults | values


def stay(admission_id: int, **values) -> dict:
    return {
        "admission_id": admission_id,
        "patient_id": 1,
        "hospital_id": 1,
        "doctor_id": 1,
        "department_id": 1,
        "admission_date": "2023-03-01",
        "discharge_date": "2023-03-04",
        "admission_type": "Elective",
        "room_number": 101,
        "medical_condition": "Flu",
        "test_results": "Normal",
        "status": "Discharged",
    } | values


def open_stay(admission_id: int, **values) -> dict:
    return stay(admission_id, discharge_date=None, status="Admitted") | values


def treatment(
    treatment_id: int, admission_id: int, cost: object = 10, **values
) -> dict:
    defaults = {
        "treatment_name": "Scan",
        "treatment_date": "2023-03-02",
        "treatment_cost": cost,
        "outcome": "Successful",
    }
    return (
        {"treatment_id": treatment_id, "admission_id": admission_id} | defaults | values
    )


def bill(admission_id: int | None, amount: object = 100, **values) -> dict:
    defaults = {
        "total_amount": amount,
        "insurance_covered": 0,
        "patient_paid": 0,
        "payment_status": "Pending",
    }
    return {"bill_id": admission_id, "admission_id": admission_id} | defaults | values


def submission(
    submission_id: int, admission_id: int | None, amount: object = 100, **values
) -> dict:
    metadata = {
        "submission_id": submission_id,
        "batch_id": submission_id,
        "submitted_at": NOON,
        "received_at": NOON,
    }
    return bill(admission_id, amount) | metadata | values


def change(change_id: int, op: str, after: dict, **values) -> dict:
    return (
        after
        | {"change_id": change_id, "op": op, "changed_at": NOON, "received_at": NOON}
        | values
    )


def request(
    intake_id: int, target: str | None, payload: dict | str | None, **values
) -> dict:
    if isinstance(payload, dict):
        payload = json.dumps(
            {
                name: None if value is None else str(value)
                for name, value in payload.items()
            }
        )
    defaults = {
        "target_table": target,
        "payload": payload,
        "submitted_by": "clerk",
        "received_at": NOON,
    }
    return {"intake_id": intake_id} | defaults | values


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write all twelve tables. Omitted ones are empty or contain the default parent row the builders reference."""
    parent_tables = {
        "hospitals": [hospital(1)],
        "departments": [department(1)],
        "doctors": [doctor(1)],
        "insurance_providers": [insurer(1)],
        "patients": [patient(1)],
    }
    for table_name in DECLARED_TABLES:
        append_rows(base_dir, table_name, (parent_tables | tables).get(table_name, []))
    return str(base_dir)


def append_rows(base_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet file. Dates may be strings, and amounts may be numbers or strings."""
    schema = to_arrow_schema(DECLARED_TABLES[table_name].struct)
    columns = {
        field.name: [_cast_value(row.get(field.name), field.type) for row in rows]
        for field in schema
    }
    table_dir = Path(base_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"{len(list(table_dir.iterdir())):04d}.parquet"
    # Streaming queries ignore dot-prefixed files, so writing and then renaming prevents partial reads.
    pq.write_table(pa.table(columns, schema), table_dir / f".{file_name}")
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_date(data_type):
        return date.fromisoformat(value)
    return value
