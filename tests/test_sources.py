"""Test readers, writers and batch tables against files on disk."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.sources import readers, writers
from meterloom.sources.batches import BatchTable, KeyedTable
from meterloom.sources.scratch import CHECKPOINT_SETTING, scratch_folder
from tests.builders import make_contract, make_df, hour, write_files
from tests.compare import get_executed_plan, rows, count_shuffles

EDGE_CASE_IDS = [
    "0012",
    "a1",
    "A1",
    " a 1+",
    "ñ€",
    'q,"%41',
    "x/../y",
    "#7",
    "a.b",
    "~",
    "x" * 300,
    "€" * 40,
]
KEY_VALUE_DATASET = schemas.Dataset("id string, value int")


@pytest.mark.parametrize("split_bytes", ["1000", "3333"])
def test_line_numbers_are_correct_regardless_of_split_size(
    spark, set_conf, tmp_path, split_bytes
):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    long_file_lines = [
        f"M;{line_no}" if line_no % 7 else "" for line_no in range(1, 2000)
    ]
    input_dir = write_files(
        tmp_path,
        {
            "P5D_long.0": "\n".join(long_file_lines),
            "F1_a b+%.0": "one\r\n\r\nthree\r\n",
        },
    )
    lines = rows(
        readers.read_exchange_lines(spark, input_dir),
        "file_name",
        "line_no",
        "line_text",
    )
    assert lines[:3] == [
        ("F1_a b+%.0", 1, "one"),
        ("F1_a b+%.0", 2, ""),
        ("F1_a b+%.0", 3, "three"),
    ]
    assert [line[1:] for line in lines[3:]] == list(enumerate(long_file_lines, start=1))


def test_read_raises_if_splits_change_after_line_count(spark, set_conf, tmp_path):
    lines = readers.read_exchange_lines(
        spark, write_files(tmp_path, {"P5D_a.0": "line\n" * 1000})
    )
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    with pytest.raises(
        SparkRuntimeException, match="changed while they were being read"
    ):
        lines.collect()


def test_text_read_avoids_shuffle_and_preserves_line_numbers_when_filtered(
    spark, tmp_path
):
    input_dir = write_files(tmp_path, {"P5D_a.0": "x\ny\nx\n", "P5D_b.0": "y\nx\n"})
    lines = readers.read_exchange_lines(spark, input_dir).filter(
        F.col("line_text") == "x"
    )
    assert rows(lines, "file_name", "line_no") == [
        ("P5D_a.0", 1),
        ("P5D_a.0", 3),
        ("P5D_b.0", 2),
    ]
    plan = get_executed_plan(lines)
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_read_includes_empty_file_and_skips_unrecognised_corrupt_file(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"P5D_a.0": "x\n", "P5D_empty.0": "", "P5D_a.0.gz": "made up, and not gzip"},
    )
    lines = readers.read_exchange_lines(spark, input_dir)
    assert rows(lines, "file_name", "line_no", "line_text") == [
        ("P5D_a.0", 1, "x"),
        ("P5D_empty.0", 1, ""),
    ]


def test_flat_per_meter_files_derive_meter_id_from_file_name(spark, tmp_path):
    text = "dt,fl,kWh\n2021/03/28 02:00,1,0.3\n2021-06-01 01:00:00,1,\n"
    input_dir = write_files(tmp_path, {"007.csv": text, "007.csv.lock": "locked"})
    assert rows(readers.read_meter_lines(spark, input_dir), "id", "line_no") == [
        ("007", 1),
        ("007", 2),
        ("007", 3),
    ]
    assert rows(readers.read_readings(spark, input_dir)) == [
        ("007", datetime(2021, 3, 28, 2), 1, 0.3),
        ("007", datetime(2021, 6, 1, 1), 1, None),
    ]


def test_metadata_columns_are_selected_by_name_and_read_as_strings(spark, tmp_path):
    header = ",".join(["extra", *reversed(schemas.METADATA.columns)])
    line = 'x,"old, ""night""\nrate",NA,NA,NA,NA,NA,"3,45",01001,0111,,15/03/2019,007'
    write_files(tmp_path, {"metadata.csv": f"{header}\n{line}\n"})
    assert rows(readers.read_metadata(spark, f"{tmp_path}/metadata.csv")) == [
        (
            "007",
            "15/03/2019",
            None,
            "0111",
            "01001",
            "3,45",
            *["NA"] * 5,
            'old, "night"\nrate',
        )
    ]


def test_large_metadata_without_multiline_values_is_splittable(
    spark, set_conf, tmp_path
):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [
        schemas.METADATA.columns,
        *[make_contract(f"{i:03}", tariff='"a, ""b"""') for i in range(100)],
    ]
    write_files(tmp_path, {"metadata.csv": "\r\n".join(map(",".join, lines))})
    metadata = readers.read_metadata(spark, f"{tmp_path}/metadata.csv")
    assert rows(metadata, "cups", "tarifa_atr") == [
        (f"{i:03}", 'a, "b"') for i in range(100)
    ]
    assert metadata.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("name", ["features.csv", "features.parquet"])
def test_write_table_round_trips_and_overwrites_on_rerun(spark, tmp_path, name):
    texts = ["", " ", None, "NA", 'a,"b"\\', "a\nb", "a\r\nb", "a\rb", "#", "ñ"]
    time = datetime(2021, 3, 28, 2, 0, 0, 1)
    features = [
        (
            "007",
            time,
            1e-7 / 3,
            date(1, 1, 1),
            date(9999, 12, 31),
            text,
            "01",
            None,
            text,
        )
        for text in texts
    ]
    writers.write_table(
        make_df(spark, schemas.FEATURES, features[:1]),
        f"{tmp_path}/{name}",
        schemas.FEATURES,
    )
    df = make_df(spark, schemas.FEATURES, features)
    assert rows(
        writers.write_table(df, f"{tmp_path}/{name}", schemas.FEATURES)
    ) == rows(df)


def test_written_csv_without_multiline_values_is_splittable(spark, set_conf, tmp_path):
    set_conf({"spark.sql.files.maxPartitionBytes": "1000"})
    df = make_df(
        spark, schemas.STUDY_READINGS, [('a,"b"', hour(n), 1.0) for n in range(200)]
    ).coalesce(1)
    stored = writers.write_table(df, f"{tmp_path}/readings.csv", schemas.STUDY_READINGS)
    assert rows(stored) == rows(df)
    assert stored.select(F.spark_partition_id()).distinct().count() > 5


def test_edge_case_ids_round_trip_through_csv(spark, tmp_path):
    df = make_df(
        spark,
        schemas.STUDY_READINGS,
        [(meter, hour(0), None) for meter in [*EDGE_CASE_IDS, "", "a\nb"]],
    )
    assert rows(
        writers.write_table(df, f"{tmp_path}/readings.csv", schemas.STUDY_READINGS)
    ) == rows(df)


def test_record_order_is_preserved_across_part_files(spark, tmp_path):
    records = spark.range(500).select(
        F.col("id").alias("place"), F.lit("m").alias("id")
    )
    writers.write_record_files(
        records.withColumn("record", F.col("place")), str(tmp_path), ["place"]
    )
    lines = rows(readers.read_meter_lines(spark, str(tmp_path)), "line_no", "line_text")
    assert [text for _, text in lines] == [str(position) for position in range(500)]


def test_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"P5D_a.0": "precious"})
    for path in (tmp_path, tmp_path / "P5D_a.0"):
        with pytest.raises(FileExistsError):
            writers.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "P5D_a.0").read_text() == "precious"


@pytest.mark.parametrize(
    "read",
    [
        readers.read_series,
        readers.read_readings,
        readers.read_meter_lines,
        readers.read_series_lines,
    ],
)
def test_read_raises_on_partially_written_directory(spark, tmp_path, read):
    write_files(tmp_path, {"part-0.csv": "committed"})
    write_files(tmp_path / "_temporary", {"part-1.csv": "not committed"})
    with pytest.raises(OSError, match="half-written"):
        read(spark, str(tmp_path))


def test_batch_table_ignores_uncommitted_batches_and_writes_idempotently(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_DATASET)
    assert rows(table.rows()) == []
    table.write(make_df(spark, KEY_VALUE_DATASET, [("a", 1)]), 1)
    writer = make_df(spark, KEY_VALUE_DATASET, [("half", 0)]).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{tmp_path}/batch=2"
    )
    assert (rows(table.rows()), table.next_batch()) == ([("a", 1)], 2)
    for _ in range(2):
        table.write(make_df(spark, KEY_VALUE_DATASET, [("b", 2)]), 2)
    assert rows(table.read()) == [("a", 1, 1), ("b", 2, 2)]


@pytest.mark.parametrize("compact_after", [2, 100])
def test_keyed_table_upsert_replaces_deletes_and_reinserts_keys(
    spark, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_DATASET, ["id"], compact_after)
    table.upsert(
        make_df(spark, KEY_VALUE_DATASET, [("a", 1), ("a", 2), ("b", 1), ("c", 1)]), 0
    )
    table.upsert(
        make_df(spark, KEY_VALUE_DATASET, [("a", 3)]),
        1,
        replacing=make_df(spark, "id string", [("a",), ("b",)]),
    )
    table.upsert(make_df(spark, KEY_VALUE_DATASET, [("b", 4)]), 2)
    assert rows(table.current(before=1)) == [("a", 1), ("a", 2), ("b", 1), ("c", 1)]
    assert rows(table.current(before=2)) == [("a", 3), ("c", 1)]
    assert rows(table.current()) == [("a", 3), ("b", 4), ("c", 1)]
    assert table.snapshots.batches() == ([1] if compact_after == 2 else [])


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(checkpoint_dir)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
