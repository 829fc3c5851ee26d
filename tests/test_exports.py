"""Tests for per-meter export files written in place by Spark tasks, using synthetic meters and readings."""

import pytest
from pyspark.sql import functions as F

from meterloom import schemas
from meterloom.sources import writers
from meterloom.sources.folder import Folder
from meterloom.sources.readers import read_series_lines
from tests.builders import make_df, hour
from tests.compare import rows

METERS = ["plain", "a b+c", "50%*", "../ñ=#?", "", "x" * 300]


@pytest.fixture
def series(spark):
    values = [0.25, None, 1e-5, 1e8, 0.0]
    return make_df(
        spark,
        schemas.SERIES,
        [(m, hour(n), 1, kwh, 0) for m in METERS for n, kwh in enumerate(values)],
    )


def read_exported_files(folder, pattern):
    return sorted(
        (file.parent.name, file.read_bytes()) for file in folder.glob(f"id=*/{pattern}")
    )


def test_export_writes_one_file_per_meter_matching_spark_writer(
    series, set_conf, monkeypatch, tmp_path
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    writers.write_series_files(
        series.repartition(2, "id"), f"{tmp_path}/mounted", in_place=True
    )
    monkeypatch.setattr(Folder, "uri", lambda folder: f"hdfs://{folder.path}")
    writers.write_series_files(
        series.repartition(2, "id"), f"{tmp_path}/remote", in_place=True
    )
    assert len(read_exported_files(tmp_path / "mounted", "*")) == len(METERS)
    assert read_exported_files(tmp_path / "mounted", "*") == read_exported_files(
        tmp_path / "remote", "part-*"
    )


def test_reading_partial_export_raises_until_rerun_overwrites_it(
    spark, series, tmp_path
):
    write_in_tasks = writers.write_in_tasks
    path = f"{tmp_path}/series"

    def write_and_fail(*args):
        def fail(batches):
            list(batches)
            raise RuntimeError("stopped by the test")

        written_df = write_in_tasks(*args)
        return written_df.mapInArrow(fail, written_df.schema)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(writers, "write_in_tasks", write_and_fail)
        writers.write_series_files(series.coalesce(1), path, in_place=True)
    with pytest.raises(OSError, match="is half-written; rerun"):
        read_series_lines(spark, path)

    writers.write_series_files(series.filter(F.col("id") == "plain"), path)
    assert rows(read_series_lines(spark, path).select("id").distinct()) == [("plain",)]
