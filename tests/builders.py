"""Helpers for building small test tables and comparing results. All users and locations are fictional."""

import json
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.plans.context import EXPORTED_AT
from hazeline.sources.schemas import EXPORTED_TABLES

NOW = EXPORTED_AT

_DUCKDB_TYPE_REPLACEMENTS = {
    "array<string>": "string[]",
    "<": "(",
    ">": ")",
    "timestamp_ntz": "timestamp",
}


def at(hours=0.0, **timedelta_kwargs):
    """Return a timestamp at the given offset from ``NOW``."""
    return NOW + timedelta(hours=hours, **timedelta_kwargs)


def to_epoch_seconds(time):
    return int((time - datetime(1970, 1, 1)).total_seconds())


def level(value):
    return None if value is None else Decimal(str(value))


@cache
def arrow_schema(ddl):
    for spark_syntax, duckdb_syntax in _DUCKDB_TYPE_REPLACEMENTS.items():
        ddl = ddl.replace(spark_syntax, duckdb_syntax)
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE shape ({ddl})")
    return connection.table("shape").to_arrow_table().schema


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema and rows given as tuples or dicts."""
    schema = arrow_schema(ddl)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema), ddl)


def table(spark, name, rows):
    return create_df(spark, EXPORTED_TABLES[name].ddl, rows)


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(EXPORTED_TABLES[name].ddl)), path
    )


def write_exports(data_dir, tables):
    assert set(tables) <= set(EXPORTED_TABLES)
    for name in EXPORTED_TABLES:
        write_table(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the exports in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for name in EXPORTED_TABLES:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def bag(result, *columns):
    """Collect a DataFrame or Arrow table into a multiset of tuples for order-insensitive comparison."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    column_values = [
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    ]
    hashable_columns = [
        [tuple(v) if isinstance(v, list) else v for v in column]
        for column in column_values
    ]
    return Counter(zip(*hashable_columns))


def to_multiset(*rows):
    """Return the given rows as a multiset, for comparison with the output of ``bag``."""
    return Counter(rows)


def collect_by_key(result, key, *columns):
    """Return a dict mapping the key column to one column or a tuple of columns. Keys must be unique."""
    rows = list(bag(result, key, *columns).elements())
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(mapping) == len(rows)
    return mapping


def pollutant(pollutant_id, name, threshold=None):
    return {
        "pollutant_id": pollutant_id,
        "pollutant_name": name,
        "safe_threshold": level(threshold),
    }


POLLUTANTS = [
    pollutant("fine", "PM2.5", 35),
    pollutant("coarse", "PM10", 75),
    pollutant("no2", "NO2", 40),
    pollutant("co", "CO", 4),
    pollutant("o3", "O3", 100),
    pollutant("so2", "SO2", 20),
    pollutant("pol-aqi", "AQI", 100),
]


def location(location_id, city=None, state="Upland", latitude=0, longitude=0):
    return {
        "location_id": location_id,
        "city_name": location_id.title() if city is None else city,
        "state_name": state,
        "latitude": Decimal(f"{latitude:.6f}"),
        "longitude": Decimal(f"{longitude:.6f}"),
    }


def user(user_id, name=None, email=None, **overrides):
    return {
        "user_id": user_id,
        "user_name": user_id if name is None else name,
        "email": f"{user_id}@example.org" if email is None else email,
        "update_rate": 60,
        **overrides,
    }


def subscription_row(user_id, location_id, subscribed_at=None):
    return {
        "user_id": user_id,
        "location_id": location_id,
        "subscribed_at": subscribed_at,
    }


def advice(rec_id, pollutant_id):
    return {
        "rec_id": rec_id,
        "rec_name": f"Advice {rec_id}",
        "pollutant_id": pollutant_id,
    }


def reading(reading_id, value, time=NOW, place="north", of="fine", received=None):
    return {
        "reading_id": reading_id,
        "reading_time": time,
        "reading_value": level(value),
        "location_id": place,
        "pollutant_id": of,
        "received_at": received or time or NOW,
    }


def alert(
    alert_id,
    user_id="ana",
    time=NOW,
    place="north",
    of="fine",
    rec_id="rec-1",
    sensor=None,
):
    return {
        "alert_id": alert_id,
        "sensor_id": sensor,
        "created_at": time,
        "pollutant_id": of,
        "user_id": user_id,
        "rec_id": rec_id,
        "location_id": place,
    }


def body(time=NOW, **components):
    return json.dumps(
        {
            "list": [
                {
                    "main": {"aqi": 2},
                    "components": components,
                    "dt": to_epoch_seconds(time),
                }
            ]
        }
    )


def response(fetch_seq, payload, place="north", status=200, kind="scheduled", run_id=1):
    return {
        "fetch_seq": fetch_seq,
        "run_id": run_id,
        "run_kind": kind,
        "fetched_at": at(seconds=fetch_seq % 10**6),
        "location_id": place,
        "http_status": status,
        "body": payload,
    }


def request(request_id, route, **fields):
    requested_at = at(microseconds=request_id)
    return {
        "request_id": request_id,
        "requested_at": requested_at,
        "route": route,
        **fields,
    }


def change(change_seq, op, row_id, batch=1, committed=True, **structs):
    return {
        "change_seq": change_seq,
        "batch_id": batch,
        "changed_at": at(seconds=change_seq),
        "is_committed": committed,
        "op": op,
        "row_id": row_id,
        **structs,
    }


def submitted_reading(value, time=NOW, place="north", of="fine"):
    return {
        "reading_time": time,
        "reading_value": value,
        "location_id": place,
        "pollutant_id": of,
    }


def network(**tables):
    """Return a base dataset with two locations, three subscribers and PM2.5 recommendations.

    Entries in ``tables`` extend or override the defaults.
    """
    return {
        "pollutants": POLLUTANTS,
        "locations": [location("north"), location("south")],
        "app_users": [user("ana"), user("bo"), user("cy")],
        "subscriptions": [
            subscription_row("ana", "north"),
            subscription_row("bo", "north"),
            subscription_row("cy", "south"),
        ],
        "recommendations": [advice("rec-2", "fine"), advice("rec-1", "fine")],
        **tables,
    }
