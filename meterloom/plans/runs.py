"""Checkpoint multi-stage jobs so that a restart reruns only the unfinished stages."""

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.config import JobConfig
from meterloom.sources.folder import Folder
from meterloom.sources.readers import list_versions
from meterloom.sources.writers import write_parquet

log = logging.getLogger(__name__)


def new_run_number() -> int:
    """Return a run number: the start time in microseconds since the Unix epoch."""
    return time.time_ns() // 1000


class Run:
    """A resumable run of a job over the named ``inputs``.

    Resumes the job's last run if it did not finish, provided that the configuration and the name, size and
    modification time of every input file are unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        job_name: str,
        inputs: Sequence[str],
    ):
        self.spark = spark
        versions = [list_versions(spark, config.path(dataset)) for dataset in inputs]
        digests = [
            files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
            for files in versions
        ]
        fingerprint = hashlib.sha256(repr((config, digests)).encode()).hexdigest()[:12]
        runs_dir = Folder(spark, config.path("runs")) / f"{job_name}-{fingerprint}"
        last_run = max(
            (int(name) for name in runs_dir.names() if name.isdigit()), default=None
        )
        is_resumed = (
            last_run is not None and not (runs_dir / str(last_run)).is_complete()
        )
        self.number = last_run if is_resumed else new_run_number()
        self._folder = runs_dir / str(self.number)
        # Each attempt writes its tables to its own folder, and cleans up only that folder.
        self._earlier_tables = [
            self._folder / name
            for name in self._folder.names()
            if name.startswith("tables-")
        ]
        self._tables = self._folder / f"tables-{new_run_number()}"
        self._tables.create()
        if is_resumed:
            log.info("continuing the unfinished run in %s", self._folder.path)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint an intermediate table, unless an earlier attempt already did, and return the stored table."""
        for tables_dir in self._earlier_tables:
            if (tables_dir / name).is_complete():
                return self.spark.read.schema(df.schema).parquet(
                    (tables_dir / name).path
                )
        return write_parquet(df, (self._tables / name).path)

    def steps(self, **actions: Callable[[], object]) -> None:
        """Run independent actions concurrently, skipping those that this run has already completed."""

        def run_if_incomplete(name: str) -> None:
            marker = self._folder / name
            if not marker.is_complete():
                actions[name]()
                marker.mark_complete()

        run_concurrently(
            self.spark, *[lambda name=name: run_if_incomplete(name) for name in actions]
        )

    def finish(self) -> None:
        """Mark the run complete so it is not resumed, and schedule cleanup of this attempt's intermediate tables."""
        self._folder.mark_complete()
        self._tables.discard_at_exit()
        for tables_dir in self._earlier_tables:
            log.info(
                "%s was left by a stopped attempt, and is no longer needed",
                tables_dir.path,
            )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small reports do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
