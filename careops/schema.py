"""Declared schema of the practice database: columns, types, keys, defaults and rules.

Every table is described once here and the rest of the package derives its
behaviour from these specs: explicit read schemas, column checks, defaults for
omitted columns, primary/unique/foreign key checks and the CHECK constraints.
Keys are ``bigint`` so that ids never run out at scale.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_len: int | None = None
    default: object | None = None
    # Default evaluated at insert time ("now"), as CURRENT_TIMESTAMP.
    default_now: bool = False


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # First id handed out when the table is empty (the next id is max + 1).
    id_floor: int = 0
    auto_increment: bool = False
    optional: bool = False
    audited: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)


def _s(name, n, not_null=False, default=None):
    return Column(name, STR, not_null=not_null, max_len=n, default=default)


def _fk(col, parent, pcol=None):
    return ForeignKey((col,), parent, (pcol or col,))


SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "insurance_plan",
            (Column("plan_id", LONG, True), _s("provider_name", 150, True), _s("plan_name", 150),
             _s("coverage_details", 255)),
            ("plan_id",), optional=True,
        ),
        TableSpec(
            "clinic_room",
            (Column("room_id", LONG, True), _s("room_name", 50, True),
             _s("room_type", 100, default="General"), _s("notes", 255, default="No notes")),
            ("room_id",),
        ),
        TableSpec(
            "specialty",
            (Column("specialty_id", LONG, True), _s("specialty_name", 100, True)),
            ("specialty_id",), unique=(("specialty_name",),), auto_increment=True, optional=True,
        ),
        TableSpec(
            "patient",
            (Column("patient_id", LONG, True), _s("full_name", 150, True), Column("dob", DATE),
             _s("email", 255), _s("phone", 30), _s("address", 255), Column("plan_id", LONG)),
            ("patient_id",), foreign_keys=(_fk("plan_id", "insurance_plan"),),
        ),
        TableSpec(
            "doctor",
            (Column("doctor_id", LONG, True), _s("full_name", 150, True), _s("email", 255),
             _s("phone", 30)),
            ("doctor_id",),
        ),
        TableSpec(
            "doctor_specialty",
            (Column("doctor_id", LONG, True), Column("specialty_id", LONG, True)),
            ("doctor_id", "specialty_id"),
            foreign_keys=(_fk("doctor_id", "doctor"), _fk("specialty_id", "specialty")),
            optional=True,
        ),
        TableSpec(
            "medication_form",
            (Column("form_id", LONG, True), _s("form_name", 50, True)),
            ("form_id",), unique=(("form_name",),), auto_increment=True,
        ),
        TableSpec(
            "medication",
            (Column("med_id", LONG, True), _s("med_name", 150, True), _s("notes", 255)),
            ("med_id",),
        ),
        TableSpec(
            "medication_variant",
            (Column("variant_id", LONG, True), Column("med_id", LONG, True),
             Column("form_id", LONG, True), _s("strength", 50, True)),
            ("variant_id",), unique=(("med_id", "form_id", "strength"),),
            foreign_keys=(_fk("med_id", "medication"), _fk("form_id", "medication_form")),
            auto_increment=True,
        ),
        TableSpec(
            "appointment",
            (Column("appt_id", LONG, True), Column("patient_id", LONG, True),
             Column("doctor_id", LONG, True), Column("starts_at", TS, True), Column("ends_at", TS),
             _s("status", 20, default="scheduled"), _s("reason", 255)),
            ("appt_id",),
            foreign_keys=(_fk("patient_id", "patient"), _fk("doctor_id", "doctor")),
            id_floor=100, audited=True,
        ),
        TableSpec(
            "appointment_room",
            (Column("appt_id", LONG, True), Column("room_id", LONG, True)),
            ("appt_id", "room_id"),
            foreign_keys=(_fk("appt_id", "appointment"), _fk("room_id", "clinic_room")),
        ),
        TableSpec(
            "prescription",
            (Column("rx_id", LONG, True), Column("appt_id", LONG, True),
             Column("variant_id", LONG, True), _s("dosage", 100), _s("route", 50, default="oral"),
             _s("frequency", 100, default="once daily"), _s("instructions", 255),
             Column("quantity", INT, default=0)),
            ("rx_id",),
            foreign_keys=(_fk("appt_id", "appointment"), _fk("variant_id", "medication_variant")),
            id_floor=1000, audited=True,
        ),
        TableSpec(
            "billing",
            (Column("bill_id", LONG, True), Column("appt_id", LONG, True),
             Column("amount", MONEY, True), _s("payment_status", 20, default="unpaid"),
             _s("payment_method", 50, default="cash"), Column("billing_date", DATE, True)),
            ("bill_id",), foreign_keys=(_fk("appt_id", "appointment"),),
            id_floor=2000, audited=True,
        ),
        TableSpec(
            "lab_test",
            (Column("test_id", LONG, True), Column("appt_id", LONG, True),
             _s("test_name", 150, True), _s("status", 30, default="pending"),
             Column("test_date", DATE)),
            ("test_id",), foreign_keys=(_fk("appt_id", "appointment"),),
        ),
        TableSpec(
            "lab_test_result",
            (Column("result_id", LONG, True), Column("test_id", LONG, True),
             _s("result_detail", 255)),
            ("result_id",), foreign_keys=(_fk("test_id", "lab_test"),), auto_increment=True,
            optional=True,
        ),
        TableSpec(
            "audit_log",
            (Column("log_id", LONG, True), _s("entity_name", 64, True), Column("entity_id", LONG),
             _s("action", 16, True), Column("performed_at", TS, True, default_now=True),
             _s("details", 1024)),
            ("log_id",), auto_increment=True, optional=True,
        ),
    ]
}

# Allowed values of the enumerated CHECK constraints, compared after case and
# accent folding (blanks are significant).
APPOINTMENT_STATUSES = ("scheduled", "completed", "cancelled")
PAYMENT_STATUSES = ("paid", "unpaid")
PAYMENT_METHODS = ("cash", "card", "insurance", "check", "online")
ROUTES = ("oral", "intravenous", "intramuscular", "topical", "inhalation", "subcutaneous")
LAB_STATUSES = ("pending", "completed")


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}") from None


def key_column(name: str) -> str:
    """Single-column primary key of a table (the one ids are allocated for)."""
    pk = spec(name).primary_key
    if len(pk) != 1:
        raise ValueError(f"{name} has a composite key {pk}")
    return pk[0]


@dataclass(frozen=True)
class CheckRule:
    """A named CHECK constraint; ``kind`` selects how the violation test is built."""

    name: str
    table: str
    column: str
    kind: str
    values: tuple[str, ...] = field(default=())


CHECK_RULES: tuple[CheckRule, ...] = (
    CheckRule("chk_patient_email", "patient", "email", "email"),
    CheckRule("chk_doctor_email", "doctor", "email", "email"),
    CheckRule("chk_mv_strength", "medication_variant", "strength", "non_empty"),
    CheckRule("chk_appt_status", "appointment", "status", "in", APPOINTMENT_STATUSES),
    CheckRule("chk_appt_time", "appointment", "ends_at", "end_after_start"),
    CheckRule("chk_rx_quantity", "prescription", "quantity", "non_negative"),
    CheckRule("chk_rx_route", "prescription", "route", "in", ROUTES),
    CheckRule("chk_billing_amount", "billing", "amount", "non_negative"),
    CheckRule("chk_billing_status", "billing", "payment_status", "in", PAYMENT_STATUSES),
    CheckRule("chk_billing_method", "billing", "payment_method", "in", PAYMENT_METHODS),
    CheckRule("chk_test_status", "lab_test", "status", "in", LAB_STATUSES),
    CheckRule("chk_plan_provider", "insurance_plan", "provider_name", "non_empty"),
)
