"""Schemas and constraints for all tables. Schemas are never inferred from files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from hazeline.functions.numbers import LEVEL_TYPE, MEAN_TYPE, TOTAL_TYPE

TIMESTAMP_TYPE = "timestamp_ntz"

SERIES_KEY = ["location_id", "pollutant_id"]
NATURAL_KEY = [*SERIES_KEY, "reading_time"]

DEFAULT_UPDATE_RATE = 60
MAX_ID_LENGTH = 36
MAX_NAME_LENGTH = 100

# Maps each foreign key to the table it references.
PARENT_TABLE = {
    "pollutant_id": "pollutants",
    "location_id": "locations",
    "user_id": "app_users",
    "rec_id": "recommendations",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, Spark types, constraints and storage layout.

    Attributes:
        key: Primary key columns.
        foreign_keys: Columns that reference a row in their ``PARENT_TABLE``.
        time_column: Timestamp column used to partition a large table by day in the store.
        by_user: Whether to partition by a hash of ``user_id`` instead.
        sort_by: Sort order within a partition's files, which enables data skipping on lookups.
        match_on: Merge key for upserts and deletes, if different from ``key``.
    """

    columns: dict[str, str]
    key: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()
    time_column: str | None = None
    by_user: bool = False
    sort_by: tuple[str, ...] = ()
    match_on: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())


class TableProvider(Protocol):
    """Interface for looking up tables by name, such as a store or a dict of DataFrames."""

    def __getitem__(self, table: str) -> DataFrame: ...


def _strings(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# The service's own tables, ordered so that each follows the tables it references.
CORE_TABLES = {
    "pollutants": TableSpec(
        {
            **_strings("pollutant_id", "pollutant_name", "unit"),
            "safe_threshold": LEVEL_TYPE,
        },
        key=("pollutant_id",),
    ),
    "locations": TableSpec(
        {
            **_strings("location_id", "city_name", "state_name"),
            "latitude": "decimal(9,6)",
            "longitude": "decimal(9,6)",
            "api_id": "string",
        },
        key=("location_id",),
    ),
    "app_users": TableSpec(
        {
            **_strings("user_id", "user_name", "full_name", "email"),
            "update_rate": "int",
        },
        key=("user_id",),
        by_user=True,
    ),
    "recommendations": TableSpec(
        _strings("rec_id", "rec_name", "description", "category", "pollutant_id"),
        key=("rec_id",),
        foreign_keys=("pollutant_id",),
    ),
    "subscriptions": TableSpec(
        {**_strings("user_id", "location_id"), "subscribed_at": TIMESTAMP_TYPE},
        key=("user_id", "location_id"),
        foreign_keys=("user_id", "location_id"),
        by_user=True,
    ),
    "readings": TableSpec(
        {
            "reading_id": "string",
            "reading_time": TIMESTAMP_TYPE,
            "reading_value": LEVEL_TYPE,
            **_strings("location_id", "pollutant_id"),
            "received_at": TIMESTAMP_TYPE,
        },
        key=("reading_id",),
        foreign_keys=("location_id", "pollutant_id"),
        time_column="reading_time",
        sort_by=("location_id",),
        # Corrections supply their own IDs, which may collide with an unrelated reading's ID.
        match_on=("reading_id", *NATURAL_KEY),
    ),
    "alerts": TableSpec(
        {
            **_strings("alert_id", "sensor_id"),
            "created_at": TIMESTAMP_TYPE,
            **_strings("pollutant_id", "user_id", "rec_id", "location_id"),
        },
        key=("alert_id",),
        foreign_keys=("pollutant_id", "user_id", "rec_id", "location_id"),
        time_column="created_at",
        sort_by=("user_id",),
    ),
}

# Read-only job inputs. Logs may contain duplicate and out-of-order entries.
INPUT_TABLES = {
    "limit_history": TableSpec(
        {
            "change_id": "bigint",
            "pollutant_id": "string",
            "safe_threshold": LEVEL_TYPE,
            "valid_from": TIMESTAMP_TYPE,
        }
    ),
    "payloads": TableSpec(
        {
            "fetch_seq": "bigint",
            "run_id": "bigint",
            "run_kind": "string",
            "fetched_at": TIMESTAMP_TYPE,
            "location_id": "string",
            "http_status": "int",
            "body": "string",
        },
        key=("fetch_seq",),
    ),
    "api_requests": TableSpec(
        {
            "request_id": "bigint",
            "requested_at": TIMESTAMP_TYPE,
            **_strings("route", "user_id", "location_id", "user_name", "email"),
        },
        key=("request_id",),
    ),
    "change_feed": TableSpec(
        {
            "change_seq": "bigint",
            "batch_id": "bigint",
            "changed_at": TIMESTAMP_TYPE,
            "is_committed": "boolean",
            **_strings("op", "row_id"),
            "reading": (
                f"struct<reading_time {TIMESTAMP_TYPE}, reading_value string, location_id string,"
                " pollutant_id string>"
            ),
            "alert": (
                f"struct<sensor_id string, created_at {TIMESTAMP_TYPE}, pollutant_id string,"
                " user_id string, rec_id string, location_id string>"
            ),
            "account": "struct<user_name string, full_name string, email string, update_rate int>",
            "omitted": "array<string>",
        }
    ),
    "flat_records": TableSpec(
        {
            **_strings(
                "user_id", "user_name", "user_email", "location_id", "location_name"
            ),
            "reading_id": "string",
            "reading_value": LEVEL_TYPE,
            **_strings("pollutant_id", "pollutant_name", "alert_id", "alert_sensor_id"),
        }
    ),
}

_NATURAL_KEY_COLUMNS = {**_strings(*SERIES_KEY), "reading_time": TIMESTAMP_TYPE}

# Tables that jobs build incrementally across runs or batches. They start out empty.
WORKING_TABLES = {
    # Every value written by a sync, with the arrival order of its source.
    "sync_ledger": TableSpec(
        {
            **_NATURAL_KEY_COLUMNS,
            "reading_value": LEVEL_TYPE,
            "arrival": "decimal(30,0)",
        },
        time_column="reading_time",
    ),
    # Responses already processed, which the next sync can skip parsing.
    "loaded_responses": TableSpec({"fetch_seq": "bigint"}),
    # Responses and individual values that a sync could not load.
    "sync_rejects": TableSpec(
        {
            "fetch_seq": "bigint",
            "run_id": "bigint",
            "fetched_at": TIMESTAMP_TYPE,
            "location_id": "string",
            "http_status": "int",
            **_strings("component_key", "pollutant_id", "reason", "raw_value"),
            "position": "int",
        },
        key=("fetch_seq", "position"),
        time_column="fetched_at",
    ),
    "rejected_corrections": TableSpec(
        {
            "change_seq": "bigint",
            "reading_id": "string",
            **_NATURAL_KEY_COLUMNS,
            **_strings("raw_value", "reason"),
        },
        key=("change_seq",),
    ),
    "rejected_signups": TableSpec(
        {"request_id": "bigint", **_strings("user_name", "email", "outcome")},
        key=("request_id",),
    ),
    # The dashboard response for each location: its AQI and latest readings.
    "aqi_responses": TableSpec(
        {
            **_strings("location_id", "city_name"),
            "aqi": "bigint",
            "pm25": LEVEL_TYPE,
            "pm25_time": TIMESTAMP_TYPE,
            "pollutant_count": "int",
            "readings": (
                "array<struct<pollutant_id string, pollutant_name string,"
                f" reading_value {LEVEL_TYPE}, reading_time {TIMESTAMP_TYPE}>>"
            ),
        },
        key=("location_id",),
    ),
    # Breaches that were loaded but whose subscribers have not been alerted yet.
    "pending_breaches": TableSpec(CORE_TABLES["readings"].columns),
    # Breaches that a sync has alerted on, with the number of subscribers alerted.
    "alerted_breaches": TableSpec(
        {**CORE_TABLES["readings"].columns, "alert_count": "bigint"},
        time_column="reading_time",
    ),
    # Alerts raised by the alerting stream. Unlike ``alerts``, includes the source reading ID.
    "raised_alerts": TableSpec(
        {
            **_strings("alert_id", "reading_id", "user_id", *SERIES_KEY, "rec_id"),
            "created_at": TIMESTAMP_TYPE,
        },
        time_column="created_at",
    ),
    # Natural keys already evaluated by the alerting stream.
    "seen_reading_keys": TableSpec(_NATURAL_KEY_COLUMNS, time_column="reading_time"),
    # Every reading version that has been applied to the running city averages.
    "reading_versions": TableSpec(
        CORE_TABLES["readings"].columns, time_column="reading_time"
    ),
    "series_totals": TableSpec(
        {**_strings(*SERIES_KEY), "level_sum": TOTAL_TYPE, "total_readings": "bigint"}
    ),
    "city_averages": TableSpec(
        {
            **_strings("city_name", "pollutant_name"),
            "average_level": MEAN_TYPE,
            "total_readings": "bigint",
        }
    ),
    "audience_changes": TableSpec(
        {"location_id": "string", "gained": "bigint", "lost": "bigint"}
    ),
    "latest_status": TableSpec(
        {
            **_strings(*SERIES_KEY, "city_name", "pollutant_name", "reading_id"),
            "reading_value": LEVEL_TYPE,
            "last_updated": TIMESTAMP_TYPE,
        },
        key=tuple(SERIES_KEY),
    ),
    "hourly_levels": TableSpec(
        {
            "pollutant_id": "string",
            "hour_start": TIMESTAMP_TYPE,
            **dict.fromkeys(("total_readings", "breaches", "late_readings"), "bigint"),
            "average_level": MEAN_TYPE,
            "max_level": LEVEL_TYPE,
        },
        key=("pollutant_id", "hour_start"),
    ),
    "alert_feeds": TableSpec(
        {
            "user_id": "string",
            "feed_rank": "int",
            "alert_id": "string",
            "created_at": TIMESTAMP_TYPE,
            **_strings("pollutant_id", "city_name", "rec_name", "description"),
        },
        key=("user_id", "feed_rank"),
        by_user=True,
    ),
    # Feeds of stored alerts and alerts raised from streamed readings, tagged with their source.
    "breach_feeds": TableSpec(
        {
            "user_id": "string",
            "feed_rank": "int",
            **_strings("origin", "source_id"),
            "created_at": TIMESTAMP_TYPE,
            **_strings(*SERIES_KEY, "rec_id", "city_name", "rec_name"),
        },
        key=("user_id", "feed_rank"),
        by_user=True,
    ),
    # Users with at least one entry in ``breach_feeds``.
    "lit_badges": TableSpec(_strings("user_id"), key=("user_id",), by_user=True),
}

EXPORTED_TABLES = {**CORE_TABLES, **INPUT_TABLES}
TABLES = {**EXPORTED_TABLES, **WORKING_TABLES}


def get_column_names(table: str) -> list[str]:
    """Return a declared table's column names in schema order."""
    return list(TABLES[table].columns)


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select and cast the columns of ``table``. Return ``df`` unchanged for undeclared tables."""
    if table not in TABLES:
        return df
    columns = TABLES[table].columns.items()
    return df.selectExpr(
        *[f"cast({name} as {dtype}) as {name}" for name, dtype in columns]
    )
