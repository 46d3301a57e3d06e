"""Streaming job tests. Input arrives in two runs with a restart in between; the second has late and duplicate rows."""

import datetime as dt
import math

import pytest
from pyspark.errors import StreamingQueryException

from foldwise.storage import bucketed
from foldwise.streaming import encoding, profiles
from foldwise.streaming.sinks import BatchConfig, KeyedTable
from tests.support import get_physical_plan, settings, values, write_file, write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new input file and runs a streaming job on the unprocessed files."""

    def run_job(job, table_name: str, rows: list[dict], **options) -> list:
        landing_dir = tmp_path / "arrivals"
        input_dir = write_rows(
            landing_dir,
            table_name,
            rows,
            name=f"file_{len(list(landing_dir.glob('*')))}",
        )
        options |= {
            "output_dir": str(tmp_path / "out"),
            "batching": BatchConfig(files_per_batch=1, state_partitions=2),
        }
        return values(job(spark, input_dir=input_dir, **options))

    return run_job


def test_late_snapshot_does_not_overwrite_newer_snapshot(deliver):
    april, may, june = (dt.date(2016, month, 28) for month in (4, 5, 6))
    current = {"ncodpers": 1, "fecha_dato": may, "ind_cco_fin_ult1": 1}
    deliver(
        profiles.track_latest_holdings,
        "bank_snapshots",
        [current, current | {"ncodpers": 2, "fecha_dato": april}],
    )
    second_batch = [
        current,
        {"ncodpers": 1, "fecha_dato": april, "ind_cno_fin_ult1": 1},
        {"ncodpers": 1, "fecha_dato": june},
        {"ncodpers": 2, "fecha_dato": may, "ind_cco_fin_ult1": 0},
    ]
    assert deliver(profiles.track_latest_holdings, "bank_snapshots", second_batch) == [
        (1, may, ["ind_cco_fin_ult1"]),
        (2, may, []),
    ]


def test_client_profiles_count_distinct_stores_across_restarts(
    spark, deliver, tmp_path
):
    def make_txn(
        transaction_id: int, date: str, store_id: int, amount: float | None
    ) -> dict:
        return {
            "transaction_id": transaction_id,
            "client_id": 1,
            "transaction_date": date,
            "store_id": store_id,
            "transaction_amount": amount,
        }

    first_result = deliver(
        profiles.track_client_profiles,
        "shop_transactions",
        [make_txn(5, "02-Jan-05", 10, None)],
    )
    assert first_result == [
        (1, 1, dt.date(2005, 1, 2), dt.date(2005, 1, 2), 0, None, 1, 10)
    ]
    second_batch = [
        make_txn(4, "02-Jan-05", 20, 6.0),
        make_txn(6, "01-Jan-03", 10, 2.0),
        make_txn(7, "31-Feb-05", 30, 99.0),
    ]
    assert deliver(
        profiles.track_client_profiles, "shop_transactions", second_batch
    ) == [(1, 3, dt.date(2003, 1, 1), dt.date(2005, 1, 2), 8, 4, 2, 10)]
    assert values(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")), "transaction_id"
    ) == [7]


def test_state_partitions_are_applied_without_changing_session_config(
    spark, deliver, tmp_path
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    deliver(
        profiles.track_daily_interest, "listings", [{"created": "2016-04-01 00:00:00"}]
    )
    assert sorted(
        path.name for path in (tmp_path / "out").glob("progress/days/state/0/[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_device_app_sets_accumulate_across_batches(deliver, tmp_path):
    early = dt.datetime(2016, 5, 1)
    late = dt.datetime(2016, 5, 7)
    events = [
        {"event_id": 1, "device_id": 9, "event_time": late},
        {"event_id": 2, "device_id": 9, "event_time": early},
    ]
    data_dir = write_rows(tmp_path / "static", "device_events", events)
    deliver(
        profiles.track_device_apps,
        "app_events",
        [{"event_id": 1, "app_id": 5}],
        data_dir=data_dir,
    )
    second_batch = [
        {"event_id": event_id, "app_id": app_id}
        for event_id, app_id in [(2, 5), (2, -7), (404, 8)]
    ]
    assert deliver(
        profiles.track_device_apps, "app_events", second_batch, data_dir=data_dir
    ) == [(9, [-7, 5], 2, late)]


def test_replaying_written_but_uncommitted_batch_is_idempotent(deliver, monkeypatch):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped for the test")

    listing = {"created": "2016-04-01 23:59:59", "interest_level": "high"}
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(KeyedTable, "upsert", upsert_then_fail)
        deliver(profiles.track_daily_interest, "listings", [listing])
    second_batch = [listing | {"interest_level": level} for level in ("low", None)]
    assert deliver(profiles.track_daily_interest, "listings", second_batch) == [
        (dt.date(2016, 4, 1), 2, 1, 0.5)
    ]


def test_new_listings_are_encoded_once_without_updating_encoders(
    spark, deliver, tmp_path
):
    train_listings = [
        {"manager_id": "m", "building_id": "b", "interest_level": "high"},
        {"manager_id": "other", "interest_level": "low"},
    ]
    encoders_dir = str(tmp_path / "encoders")
    encoding.fit_listing_encoders(
        spark, write_rows(tmp_path / "static", "listings", train_listings), encoders_dir
    )
    for listing_id in (1, 2):
        new_listings = [
            {"listing_id": listing_id, "manager_id": "m", "building_id": "unseen"}
        ]
        result = deliver(
            encoding.encode_arriving_listings,
            "listings",
            new_listings,
            encoders_dir=encoders_dir,
        )
    assert result == [
        (listing_id, 1, pytest.approx(0.5 + 0.5 / (1 + math.exp(4))), 0, 0.5)
        for listing_id in (1, 2)
    ]


def test_keyed_table_compacts_and_ignores_incomplete_batches(spark, table, tmp_path):
    schema = "key int, value int"
    sink = KeyedTable(
        spark, str(tmp_path), table(schema).schema, ["key"], compact_every=2
    )
    assert values(sink.read()) == []
    for batch_id, rows in enumerate(
        [[(1, 0), (2, 0), (3, 0)], [(1, 1), (2, 1)], [(1, None)]]
    ):
        sink.upsert(table(schema, *rows), batch_id)
    write_file(
        tmp_path / "changes" / "3" / "part-0.parquet", "left behind by a stopped run"
    )
    assert values(sink.read()) == [(1, None), (2, 1), (3, 0)]
    assert not any("/changes/0/" in path for path in sink.read().inputFiles())


def test_cleanup_removes_only_superseded_directories_from_current_run(
    spark, table, tmp_path
):
    schema = "key int, value int"
    for batch_ids in (range(1), range(1, 7)):
        sink = KeyedTable(
            spark,
            str(tmp_path),
            table(schema).schema,
            ["key"],
            compact_every=2,
            keep_snapshots=2,
        )
        for batch_id in batch_ids:
            sink.upsert(table(schema, (batch_id % 4, batch_id)), batch_id)
    assert values(sink.read()) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    assert sorted(path.name for path in tmp_path.glob("snapshots/*")) == ["3", "5"]
    assert sorted(path.name for path in tmp_path.glob("changes/*")) == [
        "0",
        "3",
        "4",
        "5",
        "6",
    ]


def test_bucketed_side_of_join_is_not_shuffled(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), bucketed(
        spark.range(50), "id", 3
    ) as static_df:
        joined_df = spark.range(40, 60).join(static_df, "id")
        assert (
            get_physical_plan(joined_df).count("Exchange") == 1
            and joined_df.count() == 10
        )
