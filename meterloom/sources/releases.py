"""Write series as ``.tar.zst`` archives of per-meter CSV files, one archive per task at a time."""

import re
import tarfile
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.sources.folder import Folder
from meterloom.sources.task_files import new_file

_HEADER = b"index,fl,kWh,imp\n"
_ARCHIVE_NAME_PATTERN = r"series-([0-9]+)\.tar\.zst"


def write_release(lines: DataFrame, path: str, n_archives: int) -> None:
    """Hash-partition series rows by meter and write their ``line_text`` to at least ``n_archives`` archives.

    An existing archive is replaced only once the new one is complete. Every archive from a previous release is
    overwritten, with an empty archive if necessary, so no stale data remains and nothing has to be deleted.
    """
    spark = lines.sparkSession
    folder = Folder(spark, path)
    name_matches = [
        re.fullmatch(_ARCHIVE_NAME_PATTERN, name)
        for name in folder.names()
        if not name.startswith(".")
    ]
    if not all(name_matches):
        raise FileExistsError(
            f"{path} holds files that are not those of an earlier release"
        )
    if not folder.exists():
        folder.create()
    n_archives = max([n_archives, *(int(match[1]) + 1 for match in name_matches)])
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_no, chunks in groupby(_iter_member_chunks(batches), itemgetter(0)):
            stem = f"series-{archive_no:05d}"
            with new_file(f"{uri}/{stem}.tar.zst") as file, pa.CompressedOutputStream(
                file, "zstd"
            ) as archive:
                archive.writelines(_tar_blocks(stem, chunks))
            yield pa.record_batch({"archive_no": [archive_no]})

    rows = lines.withColumn("archive_no", F.pmod(F.hash("id"), F.lit(n_archives)))
    archive_placeholders = spark.range(n_archives).select(
        F.col("id").cast("int").alias("archive_no")
    )
    rows = rows.unionByName(archive_placeholders, allowMissingColumns=True)
    sort_keys = ["dt", "imp", F.col("kwh").asc_nulls_last(), "fl"]
    # A tar header needs the member's size up front. Compute it here so that no task has to buffer a meter's text.
    member_window = Window.partitionBy("archive_no", "id").orderBy(*sort_keys)
    member_window = member_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_bytes = F.sum(F.octet_length("line_text") + 1).over(member_window) + len(_HEADER)
    sized_df = rows.repartitionById(n_archives, "archive_no").withColumn(
        "n_bytes", n_bytes
    )
    sorted_df = sized_df.sortWithinPartitions("archive_no", "id", *sort_keys).select(
        "archive_no", "id", "n_bytes", "line_text"
    )
    sorted_df.mapInArrow(write_partition, "archive_no bigint").write.format(
        "noop"
    ).mode("append").save()


def _iter_member_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str | None, int, bytes]]:
    """Yield the archive number, meter id, tar member size and encoded lines for each meter in each batch."""
    for batch in batches:
        run_ends = [
            pc.run_end_encode(batch[name]).run_ends for name in ("archive_no", "id")
        ]
        for start, end in pairwise([0, *np.union1d(*run_ends).tolist()]):
            text = "".join(
                f"{line}\n"
                for line in batch["line_text"][start:end].drop_null().to_pylist()
            )
            yield *(
                batch[name][start].as_py() for name in ("archive_no", "id", "n_bytes")
            ), text.encode()


def _tar_blocks(stem: str, chunks: Iterable[tuple]) -> Iterator[bytes]:
    for (meter_id, n_bytes), member_chunks in groupby(chunks, itemgetter(1, 2)):
        if meter_id is not None:
            member = tarfile.TarInfo(f"{stem}/{meter_id}.csv")
            member.size = n_bytes
            yield member.tobuf(tarfile.PAX_FORMAT, "utf-8") + _HEADER
            yield from map(itemgetter(3), member_chunks)
            yield bytes(-n_bytes % tarfile.BLOCKSIZE)
    yield bytes(2 * tarfile.BLOCKSIZE)
