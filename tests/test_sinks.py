import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from schedule_audit.cluster import new_scratch_path, get_checkpoint_dir, create_small_df
from schedule_audit.session import build_session
from schedule_audit.sinks.csv_feed import LatestCsvFeed
from schedule_audit.sinks.dated import DatePartitionedTable, count_stored_rows
from schedule_audit.sinks.versioned import VersionedTable
from tests.records import APRIL, JUNE, MAY
from tests.support import settings, to_sorted_tuples

SCHEMA = "as_of date, value int"


def with_write_failure(df):
    """Return a DataFrame with the same columns that raises an error during the write."""
    return df.repartition(2).withColumn("value", raise_error("disk full").cast("int"))


def test_replace_overwrites_only_given_partitions_and_can_empty_them(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "a [dated] table"))
    initial_df = create_small_df(
        spark, [(APRIL, 1), (MAY, 2), (JUNE, 3), (JUNE, 4)], SCHEMA
    )
    assert table.replace(initial_df, [APRIL, MAY, JUNE]) == {APRIL: 1, MAY: 1, JUNE: 2}
    replacement_df = create_small_df(spark, [(APRIL, 9), (JUNE, 5)], SCHEMA)
    assert table.replace(replacement_df, [MAY, JUNE]) == {MAY: 0, JUNE: 1}
    assert to_sorted_tuples(table.read(SCHEMA)) == [(APRIL, 1), (JUNE, 5)]
    counts_df = count_stored_rows({"t": table}, "name")
    assert to_sorted_tuples(counts_df) == [
        (APRIL, "t", 1),
        (MAY, "t", 0),
        (JUNE, "t", 1),
    ]


def test_empty_partition_preserves_schema(spark, tmp_path):
    DatePartitionedTable(spark, str(tmp_path)).replace(
        create_small_df(spark, [], SCHEMA), [MAY]
    )
    assert spark.read.parquet(str(tmp_path)).columns == ["value", "as_of"]


def test_failed_write_preserves_existing_data(spark, tmp_path):
    df = create_small_df(spark, [(MAY, 1)], SCHEMA)
    partitioned = DatePartitionedTable(spark, f"{tmp_path}/dated")
    csv_feed = LatestCsvFeed(spark, f"{tmp_path}/csv")
    versioned = VersionedTable(spark, f"{tmp_path}/versioned", SCHEMA)
    for write in (
        lambda new_df: partitioned.replace(new_df, [MAY]),
        csv_feed.replace,
        versioned.write,
    ):
        write(df)
        with pytest.raises(Exception, match="disk full"):
            write(with_write_failure(df))
    for stored_df in (
        partitioned.read(SCHEMA),
        csv_feed.read(df.schema),
        versioned.read(),
    ):
        assert to_sorted_tuples(stored_df) == [(MAY, 1)]
    versioned.write(versioned.read().withColumn("value", col("value") + 1))
    assert to_sorted_tuples(versioned.read()) == [(MAY, 2)]


def test_csv_round_trips_special_characters_in_spark_and_stdlib_readers(
    spark, tmp_path
):
    tokens = [
        "",
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "é😀",
        "\ufeff",
        "\u2028",
        "\0",
    ]
    texts = sorted(
        {"".join(parts) for parts in product(tokens, repeat=3)} | {"007", "x" * 50_000}
    )
    df = create_small_df(
        spark, [(text, text) for text in texts], "`First.One` string, `B c` string"
    )
    feed = LatestCsvFeed(spark, str(tmp_path))
    assert feed.replace(df.repartition(3)) == len(texts)
    assert to_sorted_tuples(feed.read(df.schema)) == [
        (text or None, text or None) for text in texts
    ]

    all_records = []
    for part_file in Path(feed.folder).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["First.One", "B c"]
        all_records += records
    assert sorted(all_records) == [[text, text] for text in texts]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_scratch_path(spark, "trial") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(get_checkpoint_dir(spark)) for path in paths)


def test_session_defaults_do_not_override_existing_config(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_cluster_without_checkpoint_dir_is_rejected():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=stub_context, conf={}))
