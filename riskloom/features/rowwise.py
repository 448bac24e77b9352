"""Row-level features of prepared events. They need no shuffle and also support streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, isnull, log1p

from riskloom.functions.clock import iso_weekday
from riskloom.functions.numeric import flag, or_zero
from riskloom.schema import AMOUNT, EVENT_TIME

CALENDAR_FEATURES = ("hour", "weekday")

# Maps each missing-value flag to the column it checks for null.
MISSING_FLAGS = {
    "device_missing": "device_system_version",
    "browser_missing": "browser_language",
    "timezone_missing": "timezone",
}

# Maps each risk flag to the column where 1 indicates a VoIP call, remote desktop or root access.
RISK_FLAGS = {
    "voip_flag": "phone_voip_call_state",
    "rdp_flag": "web_rdp_connection",
    "compromised_flag": "compromised",
}

DEVICE_FLAGS = (*MISSING_FLAGS, *RISK_FLAGS)


def add_calendar(events: DataFrame) -> DataFrame:
    """Add ``hour`` (0 to 23) and ``weekday`` (Monday 1 to Sunday 7) in wall-clock time."""
    event_time = col(EVENT_TIME)
    return events.withColumns(
        {"hour": hour(event_time), "weekday": iso_weekday(event_time)}
    )


def add_log_amount(events: DataFrame) -> DataFrame:
    """Add ``log_amt`` as ``log1p(amount)``, then fill null amounts with 0.

    ``log_amt`` is null if the original amount is null or at most -1.
    """
    return events.withColumns({"log_amt": log1p(AMOUNT), AMOUNT: or_zero(AMOUNT)})


def add_device_flags(events: DataFrame) -> DataFrame:
    """Add the ``DEVICE_FLAGS``. A risk flag is null when its source column is null."""
    missing_flags = {
        name: flag(isnull(source)) for name, source in MISSING_FLAGS.items()
    }
    risk_flags = {name: flag(col(source) == 1) for name, source in RISK_FLAGS.items()}
    return events.withColumns(missing_flags | risk_flags)


def add_row_features(events: DataFrame) -> DataFrame:
    """Add the calendar features, log amount and device flags."""
    return add_device_flags(add_log_amount(add_calendar(events)))
