"""Helpers for building small raw test tables from dictionaries. Omitted fields are null."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partlife.service import FEEDS
from partlife.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 1, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def add_file(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a raw table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def fill_row_ids(table_name: str, rows: list[dict]) -> list[dict]:
    """Set the table's first column to the 1-based row number in rows that omit it."""
    id_column = TABLE_SCHEMAS[table_name].split()[0]
    return [{id_column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all raw tables and return their directory. Unspecified tables are empty."""
    for name in TABLE_SCHEMAS:
        add_file(data_dir, name, fill_row_ids(name, tables.get(name, [])))
    return str(data_dir)


def usage(distance: float, **fields: object) -> str:
    return json.dumps({"distance": distance, **fields})


def component(component_id: str | None, **fields: object) -> dict:
    return {
        "id": component_id,
        "name": component_id,
        "type": "chain",
        "user_id": "u1",
        **fields,
    }


def make_listing(component_id: str | None, feed: str, **fields: object) -> dict:
    return {"run_id": 1, "feed": feed, **component(component_id, **fields)}


def bike(bike_id: str | None, **fields: object) -> dict:
    return {"run_id": 1, "id": bike_id, "name": bike_id, "user_id": "u1", **fields}


def make_installation(component_id: str, target: str, **fields: object) -> dict:
    """Build an installation record. Target IDs starting with "B" are treated as bikes."""
    is_bike = target.startswith("B")
    return {
        "id": f"{component_id} on {target}",
        "user_id": "u1",
        "component_id": component_id,
        "target_type": "bike" if is_bike else "component",
        "target_id": target,
        "bike_id": target if is_bike else "",
        **fields,
    }


def detail(
    component_id: str, *history: dict, suffix: str = "chain", **fields: object
) -> dict:
    return {
        "file_name": f"{component_id}--{suffix}.json",
        "user_id": "u1",
        "saved_at": START,
        "component": component(component_id, name="old"),
        "installations": list(history),
        **fields,
    }


def response(component_id: str, endpoint: str, body: object, **fields: object) -> dict:
    return {
        "run_id": 1,
        "user_id": "u1",
        "component_id": component_id,
        "endpoint": endpoint,
        "fetched_at": at(days=1),
        "logged_at": at(days=1),
        "http_status": 200,
        "body": json.dumps(body),
        **fields,
    }


def make_fetch_responses(
    component_id: str, *history: dict, **fields: object
) -> list[dict]:
    """Build the component and history responses of a successful fetch."""
    return [
        response(
            component_id, "component", component(component_id, name="new"), **fields
        ),
        response(component_id, "installations", list(history), **fields),
    ]


def make_successful_feed_requests(
    run_id: int = 1, feeds: tuple[str, ...] = FEEDS
) -> list[dict]:
    request = {
        "user_id": "u1",
        "requested_at": START,
        "logged_at": START,
        "http_status": 200,
    }
    return [{"run_id": run_id, "feed": feed, **request} for feed in feeds]


def backup(feed: str, records: object, **fields: object) -> dict:
    timestamps = {"taken_at": START, "uploaded_at": START}
    return {
        "user_id": "u1",
        "feed": feed,
        "body": json.dumps(records),
        **timestamps,
        **fields,
    }
