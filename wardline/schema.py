"""Schemas and column constraints for a hospital network's nine stored tables and three feeds.

These declarations are the single source of truth for readers, validators, defaults and
cascades.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal
from enum import Enum, auto

from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


class DynamicDefault(Enum):
    """Default values that are resolved at insert time."""

    TIME = auto()
    USER = auto()


class OnDelete(Enum):
    """The referential action to take when a parent row is deleted."""

    RESTRICT = auto()
    SET_NULL = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies when the column is omitted; an explicit null is preserved."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    values: tuple[str, ...] = ()
    default: str | Decimal | DynamicDefault | None = None
    unique: bool = False
    parent: str | None = None
    on_delete: OnDelete = OnDelete.RESTRICT


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key; foreign keys are named after the key they reference."""

    name: str
    fields: tuple[Field, ...]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[Field]:
        """The primary key and all columns with a unique constraint."""
        return [field for field in self.fields if field.unique or field.name == self.id]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def struct(self) -> StructType:
        """The Spark schema. All fields are nullable, because null validation is left to the jobs."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _table(name: str, *fields: Field) -> TableSpec:
    return TableSpec(name, fields)


def _key(name: str, **constraints) -> Field:
    return Field(name, LongType(), **constraints)


def _text(name: str, max_length: int | None = None, **constraints) -> Field:
    return Field(name, StringType(), max_length=max_length, **constraints)


def _enum(name: str, *values: str, **constraints) -> Field:
    return Field(name, StringType(), values=values, **constraints)


def _money(name: str, precision: int = 12, **constraints) -> Field:
    return Field(name, DecimalType(precision, 2), **constraints)


BLOOD_TYPES = ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-")

_CREATED_AT = Field(
    "created_at", TimestampType(), required=False, default=DynamicDefault.TIME
)
_RECEIVED_AT = Field("received_at", TimestampType())

HOSPITALS = _table(
    "hospitals",
    _key("hospital_id"),
    _text("hospital_name", 150),
    _text("city", 100),
    _text("state", 50),
    _enum("type", "Public", "Private", "Non-Profit"),
    Field("bed_capacity", IntegerType()),
    Field("established_yr", ShortType()),
    _CREATED_AT,
)

DEPARTMENTS = _table(
    "departments",
    _key("department_id"),
    _key("hospital_id", parent="hospitals"),
    _text("dept_name", 100),
    Field("floor_number", ByteType()),
)

DOCTORS = _table(
    "doctors",
    _key("doctor_id"),
    _key("hospital_id", parent="hospitals"),
    _key("department_id", parent="departments"),
    _text("full_name", 150),
    _text("specialization", 100),
    Field("years_exp", ByteType()),
    _text("contact_email", 150, unique=True),
    Field("joining_date", DateType()),
    _enum("status", "Active", "On Leave", "Resigned", required=False, default="Active"),
)

INSURANCE_PROVIDERS = _table(
    "insurance_providers",
    _key("provider_id"),
    _text("provider_name", 150),
    _enum("coverage_type", "Basic", "Standard", "Premium"),
    _money("max_coverage"),
    _text("contact_email", 150, required=False),
)

PATIENTS = _table(
    "patients",
    _key("patient_id"),
    _text("full_name", 150),
    Field("dob", DateType()),
    _enum("gender", "Male", "Female", "Other"),
    _enum("blood_type", *BLOOD_TYPES),
    _text("contact_phone", 20, required=False),
    _text("contact_email", 150, required=False),
    _text("city", 100, required=False),
    _text("state", 50, required=False),
    _CREATED_AT,
)

ADMISSIONS = _table(
    "admissions",
    _key("admission_id"),
    _key("patient_id", parent="patients"),
    _key("hospital_id", parent="hospitals"),
    _key("doctor_id", parent="doctors"),
    _key("department_id", parent="departments"),
    Field("admission_date", DateType()),
    Field("discharge_date", DateType(), required=False),
    _enum("admission_type", "Emergency", "Elective", "Urgent"),
    Field("room_number", ShortType()),
    _text("medical_condition", 100),
    _enum("test_results", "Normal", "Abnormal", "Inconclusive", required=False),
    _enum(
        "status",
        "Admitted",
        "Discharged",
        "Critical",
        "Deceased",
        required=False,
        default="Admitted",
    ),
    _CREATED_AT,
)

TREATMENTS = _table(
    "treatments",
    _key("treatment_id"),
    _key("admission_id", parent="admissions"),
    _text("treatment_name", 150),
    _text("medication", 150, required=False),
    _text("dosage", 100, required=False),
    Field("treatment_date", DateType()),
    _money("treatment_cost", 10),
    _enum("outcome", "Successful", "Ongoing", "Failed", "Referred"),
)

BILLING = _table(
    "billing",
    _key("bill_id"),
    _key("admission_id", parent="admissions", unique=True),
    _key(
        "provider_id",
        parent="insurance_providers",
        required=False,
        on_delete=OnDelete.SET_NULL,
    ),
    _money("total_amount"),
    _money("insurance_covered", required=False, default=Decimal("0.00")),
    _money("patient_paid", required=False, default=Decimal("0.00")),
    _enum(
        "payment_status",
        "Paid",
        "Pending",
        "Partially Paid",
        "Rejected",
        required=False,
        default="Pending",
    ),
    Field("payment_date", DateType(), required=False),
)

AUDIT_LOG = _table(
    "audit_log",
    _key("log_id"),
    _text("table_name", 100),
    _enum("operation", "INSERT", "UPDATE", "DELETE"),
    _key("record_id"),
    _text("changed_by", 100, required=False, default=DynamicDefault.USER),
    Field("changed_at", TimestampType(), required=False, default=DynamicDefault.TIME),
    _text("notes", required=False),
)

# Each CDC event holds the after-image of the stay; `change_id` defines the order of a stay's events.
ADMISSION_CHANGES = _table(
    "admission_changes",
    _key("change_id"),
    _enum("op", "INSERT", "UPDATE", "DELETE"),
    *(field for field in ADMISSIONS.fields if field is not _CREATED_AT),
    _text("old_status", required=False),
    _text("changed_by", required=False),
    Field("changed_at", TimestampType()),
    _RECEIVED_AT,
)

# Raw, unvalidated bills from the billing desks. Each batch should be committed atomically.
BILL_SUBMISSIONS = _table(
    "bill_submissions",
    _key("submission_id"),
    _key("batch_id"),
    *(
        replace(field, required=False, unique=False, default=None)
        for field in BILLING.fields[1:]
    ),
    Field("submitted_at", TimestampType()),
    _RECEIVED_AT,
)

# Single-row insert requests. The payload should be a JSON object mapping column names to string values.
INTAKE_RECORDS = _table(
    "intake_records",
    _key("intake_id"),
    _text("target_table", required=False),
    _text("payload", required=False),
    _text("submitted_by", required=False),
    _RECEIVED_AT,
)

# Listed in dependency order: parent tables before child tables.
STORED_TABLES = {
    spec.name: spec
    for spec in (
        HOSPITALS,
        DEPARTMENTS,
        INSURANCE_PROVIDERS,
        DOCTORS,
        PATIENTS,
        ADMISSIONS,
        TREATMENTS,
        BILLING,
        AUDIT_LOG,
    )
}

# Feeds have at-least-once delivery: rows with the same ID are duplicates.
FEED_TABLES = {
    spec.name: spec for spec in (ADMISSION_CHANGES, BILL_SUBMISSIONS, INTAKE_RECORDS)
}

DECLARED_TABLES = STORED_TABLES | FEED_TABLES


def get_child_references(parent: str) -> list[tuple[TableSpec, Field]]:
    """Return a (table, field) pair for each foreign key in the stored tables that references `parent`."""
    return [
        (spec, field)
        for spec in STORED_TABLES.values()
        for field in spec.references
        if field.parent == parent
    ]
