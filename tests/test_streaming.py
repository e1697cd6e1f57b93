"""Streams that are stopped, fed out of order and resumed must end where the batch query does."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortlens.functions.literals import from_records
from cohortlens.operators.rollup import summarise
from cohortlens.sources.delimited import write_csv
from cohortlens.sources.filesystem import Location
from cohortlens.sources.release import get_latest_release
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.streaming import appearance_versions, player_totals, queries, standings
from cohortlens.streaming.tables import StreamTable
from tests.awkward import INSTANTS
from tests.support import (
    assert_same_rows,
    collect_as_map,
    add_row_ids,
    run_sql,
    get_reference_sql,
    write_tables,
)

SOURCE_TABLES_BY_QUERY = {
    queries.stream_player_totals: ["appearances"],
    queries.stream_appearance_upsert: ["appearances"],
    queries.stream_gate_hourly_load: ["gate_entries", "security_incidents"],
    queries.stream_standings_upsert: ["api_responses"],
}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize(
    "stream", SOURCE_TABLES_BY_QUERY, ids=lambda stream: stream.__name__
)
def test_a_stop_after_the_write_neither_loses_nor_recounts_rows(
    spark, awkward_tables, tmp_path, monkeypatch, stream, file_format
):
    source = {feed: tmp_path / feed for feed in SOURCE_TABLES_BY_QUERY[stream]}
    source["ops_dimensions"] = f"{awkward_tables}/ops_dimensions.parquet"
    store = str(tmp_path / "store")

    def deliver(part):
        for feed in SOURCE_TABLES_BY_QUERY[stream]:
            rows = pq.read_table(f"{awkward_tables}/{feed}.parquet")
            rows = rows.take(list(range(part, len(rows), 3)))
            source[feed].mkdir(exist_ok=True)
            if file_format == "csv":
                write_csv(
                    spark.createDataFrame(rows).coalesce(1),
                    f"{source[feed]}/delivery {part}",
                )
            else:
                pq.write_table(rows, source[feed] / f"{part}.parquet")

    def add_then_stop(table, rows, batch_id, add=StreamTable.add):
        add(table, rows, batch_id)
        if not table._path.endswith(("quarantine", "failures")):
            raise OSError("stopped")

    deliver(2)
    assert not stream(spark, source, store).isEmpty()
    deliver(0)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(StreamTable, "add", add_then_stop)
        stream(spark, source, store)
    deliver(1)
    expected = run_sql(awkward_tables, get_reference_sql(stream))
    assert_same_rows(stream(spark, source, store), expected)
    plain_read = spark.read.parquet(get_latest_release(spark, store).path("result"))
    assert_same_rows(plain_read.select(expected.column_names), expected)


@pytest.mark.filterwarnings("ignore:.*lacks the columns")
def test_csv_files_land_once_and_later_ones_get_later_row_ids(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run():
        (row,) = queries.stream_appearance_upsert(
            spark, {"appearances": inbox}, f"{tmp_path}/store"
        ).collect()
        return row.row_id, row.goals, row.versions

    def stop(*_):
        raise OSError("stopped")

    (inbox / "b.csv").write_text("player_id,match_id,goals\np,m,1\n")
    assert run() == (1, 1, 1)
    (inbox / "a [2].csv").write_text("player_id,match_id,goals\np,m,2\n")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Location, "create", stop)
        run()
    assert run() == (2, 2, 2)
    (inbox / "b.csv").write_text("player_id,match_id,goals\np,m,1\np,m,3\n")
    with pytest.raises(RuntimeError, match="b.csv has changed"):
        run()


def test_a_running_stream_is_current_after_each_batch(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = str(tmp_path / "store")
    inbox.mkdir()
    arrivals = spark.readStream.schema(SCHEMAS["appearances"]).parquet(str(inbox))
    query = player_totals.start(arrivals, store, interval="100 milliseconds")
    seen = []
    try:
        for match in ("m1", "m1", "m2"):
            outing = from_records(
                spark,
                [("p", match, 2)],
                "player_id string, match_id string, goals bigint",
            )
            outing.write.parquet(str(inbox), mode="append")
            # The first wait can end on a look at the folder that began just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            seen += [
                (row.matches_played, row.goals)
                for row in player_totals.read_current_totals(spark, store).collect()
            ]
    finally:
        query.stop()
    assert seen == [(1, 2), (1, 4), (2, 6)]


def test_a_single_file_arrives_in_batches_and_only_once(
    spark, awkward_tables, tmp_path
):
    for _ in range(2):
        current = queries.stream_appearance_upsert(spark, awkward_tables, str(tmp_path))
    quarantined = appearance_versions.quarantine(spark, str(tmp_path)).read()
    assert len(list(Path(tmp_path, "current").iterdir())) == 3
    assert sum(row.versions for row in current.collect()) + quarantined.count() == 660
    stored = appearance_versions.get_current_table(spark, str(tmp_path)).read()
    assert set(stored.columns) == {*quarantined.columns, "versions"}


def test_copies_count_once_within_and_across_batches(spark, tmp_path):
    reading = {
        "entry_id": 1,
        "gate_id": 7,
        "fans_entered": 10,
        "counted_at": INSTANTS[0],
    }
    incident = {"incident_id": 1, "gate_id": 7, "occurred_at": INSTANTS[0]}
    tables = write_tables(
        tmp_path,
        ops_dimensions=[
            {"member_id": 7, "mart_table": "dim_gate", "max_capacity_per_hour": 80}
        ],
        gate_entries=[reading] * 3000 + [{**reading, "entry_id": 2}],
        security_incidents=[incident] * 3,
    )
    (hour,) = queries.stream_gate_hourly_load(spark, tables).collect()
    assert (hour.readings, hour.fans, hour.utilisation, hour.incidents) == (
        2,
        20,
        0.25,
        1,
    )


def test_a_feed_without_known_gates_gives_no_hours(spark, tmp_path):
    readings = add_row_ids([{"gate_id": 7, "counted_at": INSTANTS[0]}] * 3, "entry_id")
    assert queries.stream_gate_hourly_load(
        spark, write_tables(tmp_path, gate_entries=readings)
    ).isEmpty()


def test_a_newer_snapshot_replaces_a_league_even_when_empty(spark, tmp_path):
    log = tmp_path / "log"
    store = str(tmp_path / "store")
    log.mkdir()

    def arrives(response_id, instant, status, *teams):
        entries = [{"team": {"id": team}} for team in teams]
        body = json.dumps(
            {"children": [{"children": [{"standings": {"entries": entries}}]}]}
        )
        request = {
            "league": "a",
            "endpoint": "standings",
            "fetched_at": INSTANTS[instant],
        }
        response = {**request, "status": status, "body": body}
        write_tables(tmp_path, api_responses=[{"response_id": response_id, **response}])
        (log / f"{response_id}.parquet").write_bytes(
            (tmp_path / "api_responses.parquet").read_bytes()
        )
        stored = queries.stream_standings_upsert(spark, {"api_responses": log}, store)
        return sorted(row.team_id for row in stored.collect())

    assert arrives(1, 1, 200, "x", "x", "y") == ["x", "x", "y"]
    assert arrives(2, 4, 500, "failed") == ["x", "x", "y"]
    assert arrives(3, 3, 200) == []
    assert arrives(4, 2, 200, "stale") == []
    assert collect_as_map(
        standings.get_failure_log(spark, store).read(), "response_id", "outcome"
    ) == {2: "http_error"}


def test_neither_a_reader_nor_a_batch_goes_through_the_history(
    spark, tmp_path, monkeypatch
):
    def add_up(rows):
        return summarise(rows, ["id"], {"n": "sum(n)"})

    def names(location, names=Location.names):
        assert len(found := names(location)) <= 1
        return found

    monkeypatch.setattr(Location, "names", names)
    table = StreamTable(spark, str(tmp_path), add_up, fan_in=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    files = []
    for batch_id in (0, 1, 2, 2, *range(3, 10)):
        table.add(
            spark.range(batch_id + 1, numPartitions=1).selectExpr("id", "1L AS n"),
            batch_id,
        )
        files.append(len(table.read().inputFiles()))
    assert collect_as_map(table.read(), "id", "n") == {
        key: 10 - key for key in range(10)
    }
    assert files == [1, 2, 1, 1, 2, 3, 2, 3, 4, 1, 2]
    for batch_id, complaint in [(0, "ahead of its stream"), (12, "lacks batch 11")]:
        with pytest.raises(RuntimeError, match=complaint):
            table.add(table.read(), batch_id)
