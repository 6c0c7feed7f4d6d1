"""Stored tables that jobs write, merge into and resume from.

Everything goes through Spark's writers and readers, so any file system the
cluster can reach (HDFS, object stores) works. A versioned table keeps one
folder per committed version and a commit log; a version becomes visible only
after its data is fully written, so a job stopped half-way resumes from the
last committed version and never sees partial data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); other partitions stay.
    """
    writer = df.write.mode("overwrite")
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


class CommitLog:
    """Names of the committed steps of a job, stored as a small Parquet table.

    Each commit is its own folder, written after the step's data, so two
    writers never touch the same files and a step is either committed or not.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> set[str]:
        log = read_or_none(self.spark, f"{self.root}/commits")
        if log is None:
            return set()
        return {r["step"] for r in log.select("step").distinct().collect()}

    def last(self) -> tuple[str, int] | None:
        log = read_or_none(self.spark, f"{self.root}/commits")
        if log is None:
            return None
        row = log.orderBy(F.col("seq").desc()).select("step", "seq").first()
        return None if row is None else (row["step"], row["seq"])

    def commit(self, step: str, seq: int) -> None:
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(step).alias("step"), F.lit(seq).cast("long").alias("seq"))
        marker.write.mode("overwrite").parquet(f"{self.root}/commits/c={seq}")


class VersionedTable:
    """A table rewritten as a new version per step, with a commit log.

    ``current()`` reads the last committed version. Writing a version first
    materialises the data (cutting the lineage of iterative merges) and then
    commits it.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.log = CommitLog(spark, f"{self.root}/{name}")

    def path(self, seq: int) -> str:
        return f"{self.root}/{self.name}/v={seq}"

    def current(self) -> DataFrame | None:
        last = self.log.last()
        if last is None:
            return None
        return self.spark.read.parquet(self.path(last[1]))

    def write(self, df: DataFrame, step: str, seq: int) -> DataFrame:
        write_table(df, self.path(seq))
        self.log.commit(step, seq)
        return self.spark.read.parquet(self.path(seq))


class ChangeLog:
    """A table kept as the changes of every step, folded into one folder now and then.

    ``fold`` turns all rows written so far into the table's current rows. A
    step writes only its own changes; every ``fold_every``-th step also stores
    the folded table, so a reader meets one folded folder and fewer than
    ``fold_every`` folders of changes. Steps are numbered from 1. Which steps
    count is the caller's to commit: reading as of a step never touches what
    later, unfinished steps have written.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str,
                 fold: Callable[[DataFrame], DataFrame], fold_every: int = 16):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{name}"
        self.schema = schema
        self.fold = fold
        self.fold_every = fold_every

    def rows(self, step: int) -> DataFrame:
        """What ``fold`` needs to give the table as of ``step``."""
        folded = step - step % self.fold_every
        paths = [f"{self.folder}/folded-{folded}"] if folded else []
        paths += [self.changes_path(i) for i in range(folded + 1, step + 1)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def changes_path(self, step: int) -> str:
        return f"{self.folder}/changes-{step}"

    def current(self, step: int) -> DataFrame:
        return self.fold(self.rows(step))

    def append(self, changes: DataFrame, step: int) -> DataFrame:
        """Store the changes of ``step`` and return them as stored."""
        write_table(changes, self.changes_path(step))
        stored = self.spark.read.schema(changes.schema).parquet(self.changes_path(step))
        if step % self.fold_every == 0:
            columns = self.rows(0).columns
            everything = self.rows(step - 1).unionByName(stored.select(*columns))
            write_table(self.fold(everything), f"{self.folder}/folded-{step}")
        return stored
