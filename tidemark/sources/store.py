"""Versioned publication of the shipment table and its side outputs.

Parquet has no in-place delete or merge, and overwriting a path that is being
read empties it. So every run writes what it changes into a folder of its own
and then commits a version: a record that says in which folders the version's
parts lie. The table is split into buckets by file number. A version takes over
the buckets that a run leaves as they were, so a run that changes few files
writes few buckets.

Only one run can create the record of a version. Of two that overlap, the later
one finds the version taken and has to compare with the new table first. Readers
resolve the newest record, so they see the old table or the new one, never a
mix. A run that stops before its commit leaves a folder that nobody reads.

The tables are read and written by Spark and the records through Hadoop's file
system classes, so the store works wherever Spark can write.
"""

from __future__ import annotations

import functools
import json
import tempfile
import uuid
from collections.abc import Callable, Collection
from contextvars import ContextVar
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this application's intermediate and output tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session with no
    such setting gets a fresh temporary folder (as in tests); on a cluster the
    setting is required, because a machine-local folder is not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir()


#: Folders that the job now running has made; None outside of one that clears up after itself.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def scratch(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the work folder for one run's tables."""
    path = f"{work_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


def leaves_result(job: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job that writes its result and then removes every other folder it made, also after a failure.

    Without it, a job's DataFrame reads intermediate tables that nobody removes. The result of
    a job called by another such job is removed with the outer one's tables.
    """

    @functools.wraps(job)
    def run(spark: SparkSession, root: str) -> DataFrame:
        path = scratch(spark, job.__name__)
        made: list[str] = []
        outer = _made.set(made)
        try:
            return materialize(job(spark, root), path)
        except BaseException:
            made.append(path)
            raise
        finally:
            _made.reset(outer)
            for folder in made:
                discard(spark, folder)

    return run


def materialize(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to a shared Parquet table and read it back.

    This cuts the lineage: a lost executor later re-reads the table instead of
    recomputing the whole upstream plan. Zstandard keeps the tables smaller than Spark's default.
    With ``by``, the table is bucketed by this column, so joins and groupings by it needn't
    shuffle the table again. Spark knows buckets from its catalog alone: the table is listed
    there until it has been read back, and the files stay.
    """
    spark = df.sparkSession
    if by is None:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)
    name, buckets = f"tidemark_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(by).write.format("parquet").option("compression", "zstd").option("path", path)
    dealt.bucketBy(buckets, by).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate tables that this run made with ``scratch``."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


class OvertakenError(RuntimeError):
    """Another run has committed a version since this run read the table."""


@dataclass
class Version:
    """What a commit record says: where each bucket lies, with its number of rows and a digest of them."""

    seq: int
    run_id: str
    folder: str
    schema: str
    buckets: dict[str, dict] = field(default_factory=dict)


class SnapshotStore:
    """Committed versions of the shipment table under one root folder.

    Layout::

        <root>/runs/<run>/shipments/bucket=<n>   buckets that this run changed
        <root>/runs/<run>/missing_imo            alerts of that run (replaces the last)
        <root>/runs/<run>/out_of_range           date rejects of that run (a log)
        <root>/commits/<seq>.json                commit record of a version

    ``base`` is the table that stands as version 0 before any commit. ``key`` is the
    column that decides a row's bucket; a bucket should stay around the size of a file.
    The number of buckets can't change once there is a version.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None, key: str = "file", buckets: int = 64):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.key, self.n_buckets = key, buckets

    def versions(self) -> list[Version]:
        """Commit records in order. Only an absent log counts as empty; any other error stops the run."""
        try:
            log = self.spark.read.option("recursiveFileLookup", "true").text(f"{self.root}/commits").collect()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return sorted((Version(**json.loads(r.value)) for r in log), key=lambda v: v.seq)

    def has_run(self, run_id: str) -> bool:
        """Whether a run with this id has committed."""
        return any(v.run_id == run_id for v in self.versions())

    def current_seq(self) -> int:
        versions = self.versions()
        return versions[-1].seq if versions else 0

    def current(self) -> DataFrame:
        """The newest committed shipment table (the base table before any commit)."""
        return self.table(self.current_seq())

    def bucket(self) -> Column:
        """A row's bucket; rows without a key have one too."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int")

    def table(self, seq: int, buckets: Collection[int] | None = None) -> DataFrame:
        """The shipment table as of a version, or only some buckets of it."""
        if seq == 0:
            if self.base is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.base if buckets is None else self.base.where(self.bucket().isin(*buckets))
        version = next(v for v in self.versions() if v.seq == seq)
        schema = StructType.fromJson(json.loads(version.schema))
        parts = [f"{self.root}/runs/{at['folder']}/shipments/bucket={b}" for b, at in version.buckets.items() if buckets is None or int(b) in buckets]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def missing_imo(self) -> DataFrame:
        """The alert table: the alerts of the newest committed run."""
        return self.spark.read.parquet(f"{self.root}/runs/{self.versions()[-1].folder}/missing_imo")

    def out_of_range(self) -> DataFrame:
        """The date-reject log: rejects of every committed run, in run order."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/runs/{v.folder}/out_of_range" for v in versions])

    def publish(
        self,
        shipments: DataFrame,
        missing_imo: DataFrame,
        out_of_range: DataFrame,
        run_id: str,
        after: int | None = None,
        buckets: Collection[int] | None = None,
    ) -> int:
        """Write what differs from version ``after`` (default: the newest) and commit the next one.

        With ``buckets``, ``shipments`` has the rows of these buckets alone and all
        others are taken over unread. Returns the new sequence number. Raises
        :class:`OvertakenError`, and changes nothing, if ``after`` isn't the newest
        version any more.
        """
        versions = self.versions()
        last = versions[-1] if versions else Version(0, "", "", "")
        if after not in (None, last.seq):
            raise OvertakenError(f"version {last.seq} was committed after version {after}")
        if buckets is not None and last.seq == 0:
            raise ValueError("the first version needs all buckets")
        new = Version(last.seq + 1, run_id, f"{last.seq + 1:08d}-{uuid.uuid4().hex[:12]}", shipments.schema.json())
        folder = f"{self.root}/runs/{new.folder}"
        row = F.xxhash64(*shipments.columns)
        parts = {
            str(r.bucket): {"rows": r.rows, "digest": f"{r.mixed:x},{r.added:x}"}
            for r in shipments.groupBy(self.bucket().alias("bucket")).agg(
                F.count("*").alias("rows"), F.bit_xor(row).alias("mixed"), F.sum(F.pmod(row, F.lit(1 << 32))).alias("added")
            ).collect()
        }
        known = last.buckets if last.schema == new.schema else {}
        same = {b for b, part in parts.items() if b in known and part == {c: known[b][c] for c in part}}
        for b, part in parts.items():
            new.buckets[b] = known[b] if b in same else {"folder": new.folder, **part}
        if buckets is not None:
            new.buckets |= {b: at for b, at in last.buckets.items() if int(b) not in buckets}
        changed = [int(b) for b in parts if b not in same]
        if changed:
            rows = shipments.withColumn("bucket", self.bucket()).where(F.col("bucket").isin(*changed))
            rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/shipments")
        missing_imo.write.parquet(f"{folder}/missing_imo")
        out_of_range.write.parquet(f"{folder}/out_of_range")
        self._commit(new)
        return new.seq

    def _commit(self, version: Version) -> None:
        """Create the version's record, complete and at once, unless there is one."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsc.hadoopConfiguration()
        record = hadoop.Path(f"{self.root}/commits/{version.seq:08d}.json")
        draft = hadoop.Path(f"{self.root}/commits/.{version.folder}")
        files = record.getFileSystem(conf)
        out = files.create(draft)
        out.write(json.dumps(asdict(version)).encode())
        out.close()
        rename = getattr(hadoop, "Options$Rename")
        try:  # a rename that may not overwrite succeeds for one run only
            hadoop.FileContext.getFileContext(files.getUri(), conf).rename(
                files.makeQualified(draft), files.makeQualified(record), self.spark.sparkContext._gateway.new_array(rename, 0)
            )
        except Py4JJavaError as error:
            files.delete(draft, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise OvertakenError(f"version {version.seq} was committed meanwhile") from error
            raise
