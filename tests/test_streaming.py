"""Streams fed in shuffled parts, and killed between writes, end up as if all came at once."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from partlife.session import tune_local_shuffle_partitions
from partlife.sources.tables import stream_table
from partlife.storage.keyed_table import KeyedTable
from partlife.streaming import fetches, runs, stock, tables_sql
from tests.building import (
    add_file,
    at,
    backup,
    component,
    make_fetch_responses,
    fill_row_ids,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.hostile import generate_adversarial_tables

STREAMS = {
    runs.stream_run_gate: ("feed_requests", tables_sql.RUN_RELEASES_SQL),
    fetches.stream_detail_upsert: ("detail_responses", tables_sql.NEWEST_DOCUMENTS_SQL),
    fetches.stream_fetch_health: ("detail_responses", tables_sql.FETCH_HEALTH_SQL),
    fetches.stream_unpaired_fetches: (
        "detail_responses",
        tables_sql.UNPAIRED_FETCHES_SQL,
    ),
    stock.stream_unretire_alerts: ("list_backups", tables_sql.UNRETIRE_ALERTS_SQL),
    stock.stream_inventory: ("list_backups", tables_sql.INVENTORY_SQL),
}


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_order_batches_and_a_crash_change_nothing(spark, tmp_path, monkeypatch, stream):
    table, sql = STREAMS[stream]
    rows = generate_adversarial_tables(seed=2)[table]
    random.Random(0).shuffle(rows)
    data_dir = str(tmp_path / "raw")
    output = str(tmp_path / "output")

    add_file(data_dir, table, rows[0::3])
    assert_matches_sql(stream(spark, data_dir, output), data_dir, sql)

    merge = KeyedTable.merge

    def merge_and_die(*args):
        merge(*args)
        raise OSError("killed before the batch was acknowledged")

    add_file(data_dir, table, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="killed"
    ):
        patch.setattr(KeyedTable, "merge", merge_and_die)
        stream(spark, data_dir, output)

    add_file(data_dir, table, rows[2::3])
    assert assert_matches_sql(stream(spark, data_dir, output), data_dir, sql) > 0


def test_a_late_partner_clears_the_retry_queue(spark, tmp_path):
    record, history = fill_row_ids(
        "detail_responses", make_fetch_responses("c1", fetched_at=at(minutes=4))
    )
    data_dir = str(tmp_path / "raw")
    output = str(tmp_path / "output")

    add_file(data_dir, "detail_responses", [record])
    queue = fetches.stream_unpaired_fetches(spark, data_dir, output)
    assert rows_of(queue, "component_id", "missing_endpoint") == [
        ("c1", "installations")
    ]

    add_file(
        data_dir, "detail_responses", [history | {"fetched_at": at(minutes=9)}, record]
    )
    assert fetches.stream_unpaired_fetches(spark, data_dir, output).count() == 0


def test_inventory_moves_components_and_quarantines_files(spark, tmp_path):
    # The cut-off body is made up for the test.
    files = [
        backup("installed", [component("c1")], taken_at=at(days=1)),
        backup("retired", [component("c1")], taken_at=at(days=2)),
        backup("not_installed", [component("c1")], taken_at=at(days=0)),
        backup("installed", None, body="[{"),
    ]
    first, *later = fill_row_ids("list_backups", files)
    data_dir = str(tmp_path / "raw")
    output = str(tmp_path / "output")
    for arrivals, status in (([first], "installed"), (later, "retired")):
        add_file(data_dir, "list_backups", arrivals)
        counts = stock.stream_inventory(spark, data_dir, output)
        assert rows_of(counts, "status", "components") == [(status, 1)]
    quarantine = KeyedTable(spark, f"{output}/quarantine", ["file_id", "pos"]).read()
    assert rows_of(quarantine, "file_id", "content") == [(4, "[{")]


def test_an_absurd_distance_leaves_no_trace_once_it_is_corrected(spark, tmp_path):
    def ridden(**metres: float | None) -> list[dict]:
        return [
            component(name, usage={"distance": value}) for name, value in metres.items()
        ]

    files = [
        backup(
            "installed",
            ridden(c1=100.0, c2=1e300, c3=-7.0, c4=0.0),
            taken_at=at(days=1),
        ),
        backup("installed", ridden(c2=None, c3=None), taken_at=at(days=2)),
        backup("installed", ridden(c1=None), taken_at=at(days=3)),
        backup("installed", ridden(c4=None), taken_at=at(days=4)),
    ]
    data_dir = str(tmp_path / "raw")
    output = str(tmp_path / "output")
    for file, total in zip(
        fill_row_ids("list_backups", files), (1e300 / 1000, 0.1, 0.0, None)
    ):
        add_file(data_dir, "list_backups", [file])
        counts = stock.stream_inventory(spark, data_dir, output)
        assert rows_of(counts, "components", "total_km") == [(4, total)]


def test_a_lateness_limit_ignores_older_rows(spark, tmp_path):
    data_dir = str(tmp_path / "raw")
    output = str(tmp_path / "output")
    for days in (10, 1):
        row = make_fetch_responses("c1", response_id=days, fetched_at=at(days=days))[0]
        add_file(data_dir, "detail_responses", [row])
        windows = fetches.stream_fetch_health(
            spark, data_dir, output, max_lateness="2 days"
        )
    assert rows_of(windows, "requests") == [(1,)] * 4


def test_copies_of_one_response_do_not_all_reach_its_task(spark, tmp_path):
    record, history = fill_row_ids("detail_responses", make_fetch_responses("c1"))
    add_file(tmp_path, "detail_responses", [record] * 30_000 + [history])
    windows = fetches.fetch_health(
        stream_table(spark, str(tmp_path), "detail_responses")
    )
    writer = (
        windows.writeStream.trigger(availableNow=True)
        .outputMode("update")
        .format("memory")
    )
    query = writer.start(queryName="health", checkpointLocation=f"{tmp_path}/state")
    query.awaitTermination()
    assert rows_of(spark.table("health"), "requests") == [(1,)] * 8
    states = [
        state for progress in query.recentProgress for state in progress.stateOperators
    ]
    assert (
        0
        < sum(state.customMetrics.get("numDroppedDuplicateRows", 0) for state in states)
        < 10
    )


def test_an_unconfigured_local_session_gets_a_state_store_per_core(
    spark, sample_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    tune_local_shuffle_partitions(session)
    runs.stream_run_gate(session, sample_dir, str(tmp_path))
    stores = list((tmp_path / "checkpoint/state/0").glob("[0-9]*"))
    assert len(stores) == spark.sparkContext.defaultParallelism


def test_waiting_halves_are_not_kept_in_stream_state(spark, tmp_path):
    add_file(
        tmp_path / "raw",
        "detail_responses",
        fill_row_ids("detail_responses", make_fetch_responses("c1")),
    )
    assert (
        fetches.stream_detail_upsert(
            spark, f"{tmp_path}/raw", f"{tmp_path}/out"
        ).count()
        == 1
    )
    assert not (tmp_path / "out/checkpoint/state").exists()
