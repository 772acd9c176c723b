"""Lake tables: landed sources, the merged ticket state and versioned derived tables.

Without a transactional table format on the classpath, a table that must be replaced
atomically is kept as numbered versions: version ``n`` is a complete parquet folder written with
Spark, and a one-row-per-commit log (also written with Spark) names the versions that finished.
Readers take the highest committed version. A writer that dies before committing leaves an
uncommitted folder that the next run overwrites, so re-running any step gives the same table.
A large table keyed by id is kept in buckets, and a version holds only those that changed.
Versions that are no longer current are kept; removing them is an operator's retention choice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import tempfile
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.model import SCHEMAS, TABLE_NAMES, Tables
from cohortlens.operators.tickets import current_tickets

LAKE_CONF = "cohortlens.lake.dir"
IDS_PER_BUCKET = 2_000_000
IDS_PER_TASK = 500_000  # of an upsert, so that its memory doesn't grow with the table

LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("high_water_mark", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("buckets", T.ArrayType(T.LongType())),
])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a fresh temporary folder; on a cluster the setting is
    required, since a machine-local folder would not be shared by the executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="cohortlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def lake_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """Folder of the lake tables: ``cohortlens.lake.dir`` or a folder under the checkpoint dir.

    With ``source_dir`` the lake is kept per source, so loads of different extracts never mix.
    """
    root = spark.conf.get(LAKE_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/cohortlens"
    if source_dir:
        tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
        root = f"{root}/{tag}"
    return root


class VersionedTable:
    """A parquet table replaced as a whole by numbered, committed versions."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).json(self._log_path)
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def last_commit(self, before: int | None = None):
        """Row of the highest committed version (below ``before`` if given), or None."""
        log = self.log()
        if before is not None:
            log = log.where(F.col("version") < before)
        return log.orderBy(F.desc("version")).limit(1).first()

    def read(self, before: int | None = None) -> DataFrame:
        """The latest committed version (below ``before`` if given); empty if none."""
        last = self.last_commit(before)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(last.version))

    def write(self, df: DataFrame, version: int, high_water_mark: dt.datetime | None = None,
              note: str = "", partition_by: list[str] | None = None) -> int:
        """Writes ``df`` as ``version`` (replacing an unfinished attempt) and commits it."""
        writer = df.select(*self.schema.fieldNames()).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(version))
        return self._commit(version, high_water_mark, note)

    def _commit(self, version: int, high_water_mark: dt.datetime | None, note: str,
                buckets: Sequence[int] | None = None) -> int:
        commit = self.spark.createDataFrame(
            [(int(version), high_water_mark, note, dt.datetime.now(dt.timezone.utc), buckets)],
            LOG_SCHEMA)
        commit.coalesce(1).write.mode("append").json(self._log_path)
        return version

    def next_version(self) -> int:
        last = self.last_commit()
        return 0 if last is None else int(last.version) + 1


class BucketedTable(VersionedTable):
    """A table with one row per id, replaced bucket by bucket.

    A bucket is a range of ids, so new ids, which rise with time, touch few of them. A version holds
    only the buckets that it changed and its commit names them; readers take the newest one of each.
    ``merge`` reduces rows to one per id and must not depend on their order or on repeats, so applying
    changes again, late or in another split gives the same table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, sort_by: str,
                 merge: Callable[[DataFrame], DataFrame], ids_per_bucket: int = IDS_PER_BUCKET):
        super().__init__(spark, path, schema)
        self.key, self.sort_by, self.merge = key, sort_by, merge
        self.ids_per_bucket = ids_per_bucket
        self.bucket = F.floor(F.col(key) / ids_per_bucket).cast("long")

    def _newest(self, before: int | None = None) -> dict[int, int]:
        """The version that holds each bucket's current rows."""
        log = self.log() if before is None else self.log().where(F.col("version") < before)
        rows = (log.select("version", F.explode("buckets").alias("bucket"))
                .groupBy("bucket").agg(F.max("version").alias("version")))
        return {r.bucket: r.version for r in rows.collect()}

    def read(self, before: int | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The table as of the latest version (below ``before`` if given), or some buckets of it."""
        paths = [f"{self._version_path(v)}/bucket={b}" for b, v in self._newest(before).items()
                 if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _changed_buckets(self, changes: DataFrame, version: int) -> set[int]:
        """Buckets in which merging ``changes`` changes or adds a row."""
        reached = {r[0] for r in changes.select(self.bucket).distinct().collect()}
        known = reached & self._newest(version).keys()
        if not known:
            return reached
        some = self.merge(changes.where(self.bucket.isin(*known)))
        old = self.read(version, known).join(some.select(self.key), self.key, "left_semi").select(*self.schema.names)
        differing = self.merge(old.unionByName(some)).subtract(old)
        return reached - known | {r[0] for r in differing.select(self.bucket).distinct().collect()}

    def upsert(self, changes: DataFrame, version: int | None = None,
               high_water_mark: dt.datetime | None = None, note: str = "upsert") -> int:
        v = self.next_version() if version is None else int(version)
        changes = changes.select(*self.schema.names)
        buckets = self._changed_buckets(changes, v)
        if buckets:
            # Dealt by ranges of ids, rows are shuffled once: both the merge and the buckets need no other order.
            tasks = math.ceil(len(buckets) * self.ids_per_bucket / IDS_PER_TASK)
            rows = (self.read(v, buckets).unionByName(changes.where(self.bucket.isin(*buckets)))
                    .repartitionByRange(tasks, self.key))
            # Sorted within a bucket, so that reads bounded by that column skip row groups.
            (self.merge(rows).withColumn("bucket", self.bucket).sortWithinPartitions("bucket", self.sort_by)
             .write.mode("overwrite").partitionBy("bucket").parquet(self._version_path(v)))
        if high_water_mark is None:  # an upsert without a mark keeps the one before
            last = self.last_commit(before=v)
            high_water_mark = None if last is None else last.high_water_mark
        return self._commit(v, high_water_mark, note, sorted(buckets))

    def high_water_mark(self, before: int | None = None) -> dt.datetime | None:
        last = self.last_commit(before)
        return None if last is None else last.high_water_mark


class TicketState(BucketedTable):
    """The current ticket state: one row per ticket id, its latest version.

    Upserts merge by the same rule as :func:`current_tickets` (greater ``updated_at`` wins, NULL
    lowest, repeats change nothing), which is idempotent and order-independent: applying an
    extract twice, or an older version after a newer one, leaves the state unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, ids_per_bucket: int = IDS_PER_BUCKET):
        super().__init__(spark, f"{root.rstrip('/')}/ticket_state", SCHEMAS["tickets"], "ticket_id",
                         "created_at", current_tickets, ids_per_bucket)

    def merged(self, changes: DataFrame, before: int | None = None) -> DataFrame:
        return current_tickets(self.read(before).unionByName(changes.select(*self.schema.names)))


def land_tables(spark: SparkSession, tables: Tables, root: str) -> DataFrame:
    """Writes each table unchanged as a typed parquet table under ``root/raw``, replacing the
    previous load, and reports rows read and rows written per table.

    The counts are two scalar actions per table; the rows themselves never leave the executors.
    """
    counts = []
    for name in TABLE_NAMES:
        df = getattr(tables, name)
        path = f"{root.rstrip('/')}/raw/{name}"
        rows_read = df.count()
        df.write.mode("overwrite").parquet(path)
        rows_written = spark.read.schema(SCHEMAS[name]).parquet(path).count()
        counts.append((name, rows_read, rows_written))
    schema = "table STRING, rows_read BIGINT, rows_written BIGINT"
    return spark.createDataFrame(counts, schema)


def read_landed(spark: SparkSession, root: str) -> Tables:
    """The landed tables of :func:`land_tables`."""
    return Tables(**{n: spark.read.schema(SCHEMAS[n]).parquet(f"{root.rstrip('/')}/raw/{n}")
                     for n in TABLE_NAMES})


def changed_rows(tickets: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Distinct ticket rows changed after the high-water mark ``since`` (all when None)."""
    return _rows_since(tickets, since).distinct()


def _rows_since(tickets: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Ticket rows changed after ``since``, repeats included.

    A row's change time is the later of its creation and its last update.
    """
    if since is None:
        return tickets
    s = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    return tickets.where(F.greatest("created_at", "updated_at") > s)  # greatest skips NULL


def pull_ticket_changes(spark: SparkSession, tickets: DataFrame, state: TicketState,
                        since: dt.datetime | None = None, use_recorded_mark: bool = False
                        ) -> tuple[DataFrame, dt.datetime | None]:
    """Incremental extract: rows changed since the mark, merged into the ticket state.

    The new mark (largest ``updated_at`` or ``created_at`` among the selected rows, else the old
    mark) is recorded in the same commit as the merged state, so a run that stops before the
    commit is simply re-run from the old mark and ends in the same state.
    """
    if use_recorded_mark:
        since = state.high_water_mark()
    rows = _rows_since(tickets, since)  # neither the mark nor the merge minds repeats
    mark = rows.agg(F.max(F.greatest("updated_at", "created_at")).alias("m")).first().m
    new_mark = mark if mark is not None else since
    state.upsert(rows, high_water_mark=new_mark, note="change extract")
    return changed_rows(tickets, since), new_mark
