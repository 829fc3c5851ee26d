"""Append-only store of all delivered records, from which any meter's series can be rebuilt."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.config import JobConfig
from meterloom.operators.decode import decode_records
from meterloom.operators.deliveries import LineCounts
from meterloom.operators.relational import can_broadcast, broadcast_if_few, join_lookup
from meterloom.schemas import ENTRIES, RECORDS, Dataset
from meterloom.sources.batches import BatchTable, MeterHistory, bucket_of, in_buckets_of
from meterloom.sources.folder import Folder
from meterloom.sources.readers import read_meter_lines
from meterloom.sources.scratch import materialize

# Arrival order of stored records, used to break ties between equally ranked entries.
RECORD_ORDER = ("batch", "original_file", "line_no")

_RECORD_FILES_LOAD = 0
_SOURCES = Dataset("source string, n_bytes bigint, modified_at bigint")
_CHECKED = Dataset(
    f"{ENTRIES.ddl}, reason string, original_file string, line_no bigint, bucket int"
)


class RecordStore:
    """Records stored in numbered loads, each of which appends records or withdraws files. Single writer only.

    Legacy per-meter record files are read in place as load 0. A manifest maps each delivered file to the loads that
    contain it, and ``sources`` tracks which input file versions have been read, so the cost of a load scales with
    the delivery rather than the size of the store. Loads are immutable, so each is decoded once, on first use.
    """

    def __init__(self, spark: SparkSession, config: JobConfig):
        path = config.path("record_store")
        self.table = MeterHistory(spark, path, RECORDS)
        self.sources = BatchTable(spark, f"{path}/_manifest/sources", _SOURCES)
        self._files = BatchTable(
            spark, f"{path}/_manifest/files", Dataset("original_file string")
        )
        self._meters = BatchTable(
            spark, f"{path}/_manifest/meters", Dataset("id string")
        )
        self._withdrawn = BatchTable(
            spark, f"{path}/_manifest/withdrawn", Dataset("file_name string")
        )
        self._checked = BatchTable(spark, f"{path}/_checked/records", _CHECKED)
        self._record_files = Folder(spark, config.path("record_files"))
        self._all_record_files_checked: DataFrame | None = None

    def loads(self) -> list[int]:
        stored_loads = sorted(self.table.batches() + self._withdrawn.batches())
        return [_RECORD_FILES_LOAD] * self._record_files.exists() + stored_loads

    def next_load(self) -> int:
        return max(self.loads(), default=_RECORD_FILES_LOAD) + 1

    def read(
        self, loads: list[int] | None = None, meters: DataFrame | None = None
    ) -> DataFrame:
        """Return ``id``, ``record`` and the ``RECORD_ORDER`` columns, optionally filtered by load and meter."""
        return self._without_withdrawn(self._stored(loads, meters)).drop("bucket")

    def checked(self, meters: DataFrame | None = None) -> DataFrame:
        """Return the ``decode_records`` output, filtered to ``meters`` only if that is small enough to broadcast."""
        return self._without_withdrawn(self.ever_checked(meters), F.col("file_name"))

    def ever_checked(self, meters: DataFrame | None = None) -> DataFrame:
        """Like ``checked``, but including withdrawn records. Each record has its ``file_name``."""
        for load in sorted(set(self.table.batches()) - set(self._checked.batches())):
            self._checked.write(decode_records(self._stored([load])), load)
        decoded = self._checked.read(self.table.batches()).withColumn(
            "file_name", F.col("original_file")
        )
        if self._record_files.exists():
            decoded = decoded.unionByName(self._check_record_files(meters))
        if meters is not None and can_broadcast(meters.count()):
            decoded = decoded.filter(in_buckets_of(meters)).join(
                F.broadcast(meters), "id", "left_semi"
            )
        return decoded.drop("bucket")

    def read_meter(self, meter_id: str) -> DataFrame:
        """Read one meter's records. The scan is pruned to its bucket, whose files are sorted by meter."""
        meter_filter = (F.col("id") == meter_id) & (
            F.col("bucket") == bucket_of(F.lit(meter_id))
        )
        return self._without_withdrawn(self._stored().filter(meter_filter)).drop(
            "bucket"
        )

    def loaded_records(self) -> DataFrame:
        """Return the records ingested from exchange files, excluding withdrawn ones."""
        return self._without_withdrawn(self.table.rows())

    def ever_held(self) -> DataFrame:
        """Return ``id`` and ``file_name`` for all records, withdrawn or not, without scanning ingested record text."""
        ingested = self.table.rows().select(
            "id", F.col("original_file").alias("file_name")
        )
        if not self._record_files.exists():
            return ingested
        return ingested.union(
            self._stored([_RECORD_FILES_LOAD]).select("id", _file_of_record())
        )

    def meters_in_files(self, files: DataFrame) -> DataFrame:
        return (
            join_lookup(self.ever_held().distinct(), files, "left_semi", on="file_name")
            .select("id")
            .distinct()
        )

    def meters_changed_by(self, loads: list[int]) -> DataFrame:
        """Return meters with records added or withdrawn by ``loads``, scanning only loads without a meter manifest."""
        indexed_loads = set(loads) & set(self._meters.batches())
        unindexed_records = self.read(
            sorted(set(loads) - indexed_loads - {_RECORD_FILES_LOAD})
        )
        meters = (
            self._meters.read(sorted(indexed_loads))
            .select("id")
            .union(unindexed_records.select("id"))
        )
        if _RECORD_FILES_LOAD in loads:
            meters = meters.union(self._check_record_files(None).select("id"))
        if withdrawal_loads := sorted(set(loads) & set(self._withdrawn.batches())):
            meters = meters.union(
                self.meters_in_files(
                    self._withdrawn.read(withdrawal_loads).select("file_name")
                )
            )
        return meters.distinct()

    def append(self, records: DataFrame, counts: LineCounts | None = None) -> None:
        """Append records that are not already stored as a new load, so reruns are idempotent.

        A file redelivered under the same name adds only its new or changed lines. If ``counts`` for the source
        lines is given, records from new files are scanned only for the write itself.
        """
        self._complete_manifest()
        active_records = self._without_withdrawn(records)
        load = self.next_load()
        if counts is None:
            self.table.write(
                self._not_yet_stored(active_records, active_records),
                load,
                source=records,
            )
        else:
            files = counts.files.filter(F.col("n_records") > 0).select(
                F.col("file_name").alias("original_file")
            )
            new_records = self._not_yet_stored(
                active_records, self._without_withdrawn(files, F.col("original_file"))
            )
            self.table.write(
                new_records, load, source=counts.meters, weight="n_records"
            )
            # The counts match the load only if none of its files was previously ingested or withdrawn.
            if (
                new_records is active_records
                and files.intersect(self._withdrawn.rows()).isEmpty()
            ):
                self._files.write(files, load)
                self._meters.write(counts.meters, load)
        self._complete_manifest()

    def withdraw(self, files: DataFrame) -> None:
        """Atomically soft-delete records by ``file_name``, excluding them from all later reads and loads."""
        if not (new_withdrawals := files.subtract(self._withdrawn.rows())).isEmpty():
            self._withdrawn.write(new_withdrawals, self.next_load())

    def _stored(
        self, loads: list[int] | None = None, meters: DataFrame | None = None
    ) -> DataFrame:
        loads = self.loads() if loads is None else loads
        batches = sorted(set(loads) & set(self.table.batches()))
        records = (
            self.table.read(batches)
            if meters is None
            else self.table.of_meters(meters, batches)
        )
        if _RECORD_FILES_LOAD not in loads:
            return records.drop("file_type")
        lines = read_meter_lines(self._record_files.spark, self._record_files.path)
        lines = lines if meters is None else join_lookup(lines, meters, "left_semi")
        legacy_records = lines.withColumns(
            {"batch": F.lit(_RECORD_FILES_LOAD), "bucket": bucket_of(F.col("id"))}
        )
        legacy_records = legacy_records.withColumnRenamed("line_text", "record")
        return records.drop("file_type").unionByName(
            legacy_records, allowMissingColumns=True
        )

    def _check_record_files(self, meters: DataFrame | None) -> DataFrame:
        """Decode the legacy record files. They may change between jobs, so the result is cached per instance only."""
        if self._all_record_files_checked is not None:
            return self._all_record_files_checked
        records = self._stored([_RECORD_FILES_LOAD], meters).withColumn(
            "file_name", _file_of_record()
        )
        decoded = materialize(decode_records(records), "checked-records")
        if meters is None:
            self._all_record_files_checked = decoded
        return decoded

    def _without_withdrawn(
        self, records: DataFrame, file_name: Column | None = None
    ) -> DataFrame:
        if not self._withdrawn.batches():
            return records
        withdrawn = self._withdrawn.rows().toDF("withdrawn_file")
        is_withdrawn = (_file_of_record() if file_name is None else file_name) == F.col(
            "withdrawn_file"
        )
        return records.join(
            broadcast_if_few(withdrawn, withdrawn.count()), is_withdrawn, "left_anti"
        )

    def _complete_manifest(self) -> None:
        """Backfill the file manifest for the latest load and for any load whose job stopped before writing it."""
        for load in sorted(set(self.table.batches()) - set(self._files.batches())):
            self._files.write(
                self.table.read([load]).select("original_file").distinct(), load
            )

    def _not_yet_stored(self, records: DataFrame, files: DataFrame) -> DataFrame:
        """Deduplicate ``records`` against the store.

        Only ``files`` already in the manifest are compared line by line, and only against the loads containing them.
        """
        if not self._files.batches():
            return records
        delivered_files = files.select("original_file").distinct()
        known_files = materialize(
            self._files.read().join(delivered_files, "original_file", "left_semi"),
            "known-files",
        )
        loads = [row.batch for row in known_files.select("batch").distinct().collect()]
        if not loads:
            return records

        def join_known_files(df: DataFrame, how: str) -> DataFrame:
            return join_lookup(
                df, known_files.select("original_file"), how, on="original_file"
            )

        # Force a sort-merge join: records compress so well that Spark would underestimate them and broadcast.
        stored = join_known_files(self.table.read(loads), "left_semi").hint("merge")
        changed = join_known_files(records, "left_semi").join(
            stored, ["line_no", "original_file", "record"], "left_anti"
        )
        return join_known_files(records, "left_anti").unionByName(changed)


def _file_of_record() -> Column:
    """Return a record's source file name. Legacy records store it only in the record text."""
    return F.coalesce("original_file", F.substring_index("record", ";", 1))
