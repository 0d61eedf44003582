"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from partlife.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Sort by float columns last so that rounding differences do not misalign rows.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*sorted_table.to_pydict().values()))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that schema and rows match the query, ignoring row order, and return the row count."""
    actual = _strip_time_zones(result.toArrow())
    expected = _strip_time_zones(run_sql(data_dir, sql))
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n!=\n{expected_row}"
    assert actual.num_rows == expected.num_rows
    return actual.num_rows


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame, or the given columns, as tuples sorted with nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(result: DataFrame) -> str:
    """Return the formatted physical plan, which is final once `result` has been collected."""
    sql_utils = result.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(result._jdf.queryExecution(), "formatted")


def measure_shuffle_writes(spark: SparkSession, action: Callable[[], object]) -> Row:
    """Run `action` and return the total shuffle write `rows` and `bytes` across its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return Row(
        rows=sum(stage.shuffleWriteRecords() for stage in stages),
        bytes=sum(stage.shuffleWriteBytes() for stage in stages),
    )
