"""Declared schemas of the raw feeds.

Money is ``decimal(10,2)``; timestamps are wall-clock ``timestamp_ntz``; text
dates stay strings until a typed load parses them.
"""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TS = "timestamp_ntz"
_MONEY = "decimal(10,2)"
_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    _TS: TimestampNTZType(),
    _MONEY: DecimalType(10, 2),
}


def _schema(columns: str) -> StructType:
    """``"name type, name type"`` with the few column types the feeds use."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "departments": _schema(
        f"department_id string, department_name string, manager string, description string, created_at {_TS}, updated_at {_TS}"
    ),
    "employees": _schema(
        "employee_id string, employee_name string, gender string, phone string, email string, department_id string, "
        "position_name string, hire_date string, termination_date string, status string, "
        f"salary {_MONEY}, username string, password_hash string, created_at {_TS}, updated_at {_TS}"
    ),
    "customers": _schema("id bigint, name string, phone string, id_card string, created_at string"),
    "rooms": _schema(
        f"room_number string, room_type string, has_window int, has_breakfast int, price {_MONEY}, status string, "
        "description string, area int, capacity int"
    ),
    "bookings": _schema(
        "order_id string, customer_id bigint, room_number string, employee_id string, check_in_date string, "
        f"check_out_date string, days int, total_amount {_MONEY}, paid_amount {_MONEY}, payment_status string, "
        f"order_status string, special_requests string, created_at {_TS}, updated_at {_TS}"
    ),
    "booking_requests": _schema(
        "request_id bigint, customer_id bigint, room_number string, check_in_date string, check_out_date string, "
        f"employee_id string, order_status string, payment_status string, total_amount {_MONEY}, paid_amount {_MONEY}, "
        f"special_requests string, submitted_at {_TS}"
    ),
    "payments": _schema(
        f"payment_id bigint, order_id string, payment_amount {_MONEY}, channel string, paid_at {_TS}, recorded_at {_TS}"
    ),
    "room_actions": _schema(
        f"action_id bigint, room_number string, action string, operator_id string, acted_at {_TS}, recorded_at {_TS}"
    ),
    "booking_changes": _schema(
        "change_id bigint, order_id string, op string, room_number string, check_in_date string, check_out_date string, "
        f"days int, total_amount {_MONEY}, paid_amount {_MONEY}, payment_status string, order_status string, "
        f"special_requests string, employee_id string, changed_at {_TS}"
    ),
    "guest_signups": _schema(f"signup_id bigint, name string, phone string, id_card string, submitted_at {_TS}"),
    "access_log": _schema(
        f"logged_at {_TS}, username string, role string, department_name string, page string, status_code int"
    ),
    "forecasts": _schema(f"forecast_id bigint, city string, fetched_at {_TS}, payload string"),
    "room_changes": _schema(
        "change_id bigint, op string, room_number string, room_type string, has_window int, capacity int, area int, "
        f"price {_MONEY}, description string, changed_at {_TS}"
    ),
    "staff_changes": _schema(
        "change_id bigint, op string, employee_id string, employee_name string, gender string, phone string, email string, "
        f"department_id string, position_name string, hire_date string, status string, salary {_MONEY}, username string, changed_at {_TS}"
    ),
    "guest_changes": _schema(f"change_id bigint, customer_id bigint, op string, name string, phone string, id_card string, changed_at {_TS}"),
    "offline_bookings": _schema(
        "record_id bigint, op string, order_id string, customer_id bigint, room_number string, employee_id string, "
        f"check_in_date string, check_out_date string, days int, total_amount {_MONEY}, paid_amount {_MONEY}, "
        f"payment_status string, order_status string, special_requests string, created_at {_TS}, updated_at {_TS}"
    ),
    "documents": _schema("doc_id bigint, text string, lang string, source string, n_chars int"),
}

# Primary keys of the five core tables.
KEYS = {
    "departments": "department_id",
    "employees": "employee_id",
    "customers": "id",
    "rooms": "room_number",
    "bookings": "order_id",
}

BOOKING_COLUMNS = [f.name for f in SCHEMAS["bookings"].fields]
ROOM_COLUMNS = [f.name for f in SCHEMAS["rooms"].fields]
EMPLOYEE_COLUMNS = [f.name for f in SCHEMAS["employees"].fields]
CUSTOMER_COLUMNS = [f.name for f in SCHEMAS["customers"].fields]
DEPARTMENT_COLUMNS = [f.name for f in SCHEMAS["departments"].fields]
