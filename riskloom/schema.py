"""Schemas for the raw transaction logs and fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

# The misspelling matches the column name in the bank's exports.
AMOUNT = "operaton_amt"
EVENT_TIME = "event_dttm"

EVENT_KEY = ("customer_id", "event_id")

# Default scope for customer and session features: windows never span export files.
FILE_SCOPE = ("file_no",)

# Splits in chronological order. Models are fitted on the history splits, never on the test split.
HISTORY_SPLITS = ("pretrain", "train", "pretest")
SPLITS = (*HISTORY_SPLITS, "test")

CATEGORIES = (
    "mcc_code",
    "event_desc",
    "event_type_nm",
    "channel_indicator_type",
    "channel_indicator_sub_type",
    "currency_iso_cd",
    "pos_cd",
    "accept_language",
    "browser_language",
    "timezone",
    "operating_system_type",
)

LOG_SCHEMA = (
    StructType()
    .add("customer_id", LongType())
    .add("event_id", LongType())
    .add(EVENT_TIME, StringType())
    .add("session_id", LongType())
    .add(AMOUNT, DoubleType())
    .add("event_type_nm", StringType())
    .add("event_desc", IntegerType())
    .add("channel_indicator_type", IntegerType())
    .add("channel_indicator_sub_type", IntegerType())
    .add("currency_iso_cd", IntegerType())
    .add("mcc_code", StringType())
    .add("pos_cd", IntegerType())
    .add("accept_language", StringType())
    .add("browser_language", StringType())
    .add("timezone", IntegerType())
    .add("operating_system_type", IntegerType())
    .add("device_system_version", StringType())
    .add("developer_tools", StringType())
    .add("phone_voip_call_state", IntegerType())
    .add("web_rdp_connection", IntegerType())
    .add("compromised", StringType())
    .add("file_no", IntegerType())
)

LABEL_SCHEMA = (
    StructType()
    .add("customer_id", LongType())
    .add("event_id", LongType())
    .add("target", IntegerType())
)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def check_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Return ``df``, or raise :class:`SchemaError` listing all missing columns and type mismatches.

    Extra columns are allowed; jobs pass them through.
    """
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    return df
