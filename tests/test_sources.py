import csv
import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from plumbline import schemas
from plumbline.functions.times import EPOCH, HOUR, utc_date
from plumbline.session import new_scratch_path
from plumbline.sources import topics
from plumbline.sources.frames import conform_to_schema, create_dataframe
from plumbline.sources.logs import prediction_log
from plumbline.sources.snapshots import SnapshotTable
from plumbline.sources.tables import read_table
from tests.builders import time_at, make_log_row
from tests.comparing import (
    assert_same_rows,
    is_close,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

TIMESTAMPED_SCHEMA = "key int, time timestamp, value string"


def make_csv_edge_case_rows() -> list[dict]:
    """Build synthetic log rows covering CSV quoting, escaping, encoding and null edge cases."""
    rng = random.Random(7)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "😀",
        "null",
        "\\N",
        "\0",
        "a",
    ]
    messages = [None, "", "x" * 100_000, *tokens]
    messages += [
        "".join(rng.choices(tokens, k=rng.randrange(1, 7))) for _ in range(600)
    ]
    predictions = [math.nan, math.inf, -math.inf, 0.1 + 0.2, 5e-324, None]
    return [
        make_log_row(
            request_id,
            logged_at=time_at(days=request_id % 2, microseconds=request_id),
            model_uri=rng.choice(messages[3:]),
            error_message=message,
            prediction=rng.choice(predictions),
        )
        for request_id, message in enumerate(messages)
    ]


def test_csv_log_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    df = create_dataframe(spark, make_csv_edge_case_rows(), schemas.PREDICTION_LOG)
    log = prediction_log(spark, str(tmp_path))
    log.append(df)
    assert_same_rows(collect_dicts(log.read()), collect_dicts(df))

    messages_by_id = {}
    for path in tmp_path.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            messages_by_id |= {
                int(row["request_id"]): row["error_message"]
                for row in csv.DictReader(file)
            }
    assert messages_by_id == {
        row["request_id"]: row["error_message"] or ""
        for row in make_csv_edge_case_rows()
    }


def test_log_deduplicates_rows_across_appends(spark, tmp_path):
    log = prediction_log(spark, str(tmp_path / "log"))
    assert log.read().count() == 0
    for request_ids in ([1, 1, 2], [2, 3], [1, 2, 3], []):
        rows = [
            make_log_row(request_id, logged_at=time_at(days=request_id))
            for request_id in request_ids
        ]
        log.append(create_dataframe(spark, rows, schemas.PREDICTION_LOG))
    assert collect_sorted_tuples(log.read(), "request_id") == [(1,), (2,), (3,)]


def test_append_prunes_key_index_by_hour_and_parses_each_file_once(spark, tmp_path):
    log = prediction_log(spark, str(tmp_path))
    for hours in ([0, 1, 30], [1, 2], [2, 5]):
        rows = [make_log_row(hour, logged_at=time_at(hours=hour)) for hour in hours]
        log.append(create_dataframe(spark, rows, schemas.PREDICTION_LOG))
    keys_df = log.keys_in([(time_at(hours=hour) - EPOCH) // HOUR for hour in (1, 5)])
    assert collect_sorted_tuples(keys_df, "request_id") == [(1,), (5,)]
    assert "FileScan csv" not in get_physical_plan(
        keys_df
    ) and "GreaterThanOrEqual(logged_at" in get_physical_plan(keys_df)
    index_row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("_keys/**/*.parquet")
    ]
    assert (sum(index_row_counts), read_table(spark, str(tmp_path)).count()) == (4, 5)


def test_mismatched_csv_header_is_rejected(spark, tmp_path):
    partition_dir = tmp_path / "day=2026-05-01"
    partition_dir.mkdir()
    columns = create_dataframe(spark, [], schemas.PREDICTION_LOG).columns
    (partition_dir / "part.csv").write_text(
        ",".join(["id", *columns[1:]]) + "\n1" + "," * 13 + "\n"
    )
    with pytest.raises(ValueError, match="missing columns: request_id"):
        read_table(spark, str(partition_dir), schemas.PREDICTION_LOG)
    with pytest.raises(Exception, match="header"):
        prediction_log(spark, str(tmp_path)).read().collect()


def test_reads_csv_written_by_other_tools(spark, tmp_path):
    (tmp_path / "cities.csv").write_bytes(b"city,price\r\nA,1.5\r\n,-inf\r\nB,nan\r\n")
    df = read_table(spark, str(tmp_path / "cities.csv"), "city string, price double")
    assert is_close(
        collect_sorted_tuples(df), [(None, -math.inf), ("A", 1.5), ("B", math.nan)]
    )


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_table(spark, str(tmp_path / "nowhere"))


def test_failed_write_keeps_previous_snapshot_current(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3), step=1)
    failing_df = spark.range(9).select(
        when(col("id") == 8, raise_error("lost")).otherwise(0).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, step=2)
    assert (table.read().count(), table.notes()) == (3, {"step": 1})
    table.replace(spark.range(5))
    assert read_table(spark, str(tmp_path)).count() == 5
    assert len(table.unused_versions()) == 2


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), utc_date("time"))
    initial_rows = [
        (1, time_at(), "old"),
        (2, time_at(days=1), "old"),
        (3, time_at(days=1), "old"),
    ]
    table.upsert(create_dataframe(spark, initial_rows, TIMESTAMPED_SCHEMA), ["key"])
    table.upsert(
        create_dataframe(spark, [(2, time_at(days=1), "new")], TIMESTAMPED_SCHEMA),
        ["key"],
    )
    assert collect_sorted_tuples(table.read(), "key", "value") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
    ]
    assert [path.name for path in tmp_path.glob("v00000002/data/period=*")] == [
        "period=2026-05-02"
    ]
    assert table.unused_versions() == []


def test_conform_to_schema_matches_columns_by_name(spark):
    df = create_dataframe(
        spark, [("x", True, 1)], "value string, extra boolean, key int"
    )
    assert collect_dicts(conform_to_schema(df, TIMESTAMPED_SCHEMA)) == [
        {"key": 1, "time": None, "value": "x"}
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert (spark.conf.get("spark.checkpoint.dir", None) or "") in first_path


def test_topic_uri_parsing_and_kafka_record_conversion(spark):
    assert topics.open_topic(spark, "kafka://a:1,b:1/prices") == topics.KafkaTopic(
        spark, "a:1,b:1", "prices"
    )
    assert topics.open_topic(spark, "/data/prices") == topics.FolderTopic(
        spark, "/data/prices"
    )
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        topics.open_topic(spark, "kafka://a:1")

    produced_df = topics.to_kafka(
        create_dataframe(spark, [("é", "{}")], "msg_key string, msg_value string")
    )
    assert collect_dicts(produced_df) == [{"key": "é".encode(), "value": b"{}"}]
    consumed_df = produced_df.withColumns(
        {"partition": lit(2), "offset": lit(9), "timestamp": lit(time_at())}
    )
    assert collect_sorted_tuples(topics.from_kafka(consumed_df)) == [
        (9, 2, time_at(), b"{}")
    ]
