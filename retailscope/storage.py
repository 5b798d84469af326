"""Where the library writes: folders under the cluster's shared checkpoint folder.

Tables, stream checkpoints and published copies go below ``spark.checkpoint.dir``,
which a cluster points at shared storage.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LIBRARY_FOLDER = "retailscope"
# Optional session setting naming a sub-folder for one deployment or run, so
# separate runs keep separate tables and stream checkpoints.
NAMESPACE_SETTING = "spark.retailscope.namespace"


def shared_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the executors can reach"
        )
    return base.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output below the shared folder."""
    namespace = spark.conf.get(NAMESPACE_SETTING, None)
    prefix = [shared_base(spark), LIBRARY_FOLDER] + ([namespace] if namespace else [])
    return "/".join(prefix + list(parts))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a folder of its own and return it read back.

    Every call gets a new folder, so results of earlier calls stay readable and
    a lost executor re-reads the files instead of repeating the work.
    """
    path = shared_path(df.sparkSession, "runs", f"{name}-{uuid.uuid4().hex}")
    return write_table(df, path, partition_by)


def source_key(*parts: str) -> str:
    """Short name for what a job reads, so that jobs over other sources keep other tables."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


class SwitchedTables:
    """Tables of one job, by partition, switched to new versions together.

    Partitions are named by the text of column ``part``.  Superseded versions stay
    in storage for readers that still use them.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(home).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = sorted(self._names(f"{home}/switches"))
        self._number = int(found[-1].split(".")[0]) + 1 if found else 0
        self._tables: dict[str, dict[str, str]] = {}
        if found:
            self._tables = json.loads(spark.read.text(f"{home}/switches/{found[-1]}", wholetext=True).first()[0])

    def _names(self, folder: str) -> list[str]:
        if not self._fs.exists(self._path(folder)):
            return []
        return [x.getPath().getName() for x in self._fs.listStatus(self._path(folder)) if x.getPath().getName()[0] not in "._"]

    def parts(self, table: str) -> dict[str, str]:
        """The folder of every partition of the table."""
        return dict(self._tables.get(table, {}))

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame | None:
        """The table, or some of its partitions; None while there are none."""
        held = self._tables.get(table, {})
        folders = [v for k, v in held.items() if parts is None or k in parts]
        return self.spark.read.parquet(*folders) if folders else None

    def write(self, table: str, rows: DataFrame, parts: Sequence[str]) -> DataFrame | None:
        """Write new versions of ``parts`` from ``rows`` and return them; others stay as they are.

        Rows are dealt out by partition, and adaptive execution splits partitions
        that are large, so a busy day or customer is written by several tasks.
        """
        version = f"{self.home}/{table}/{uuid.uuid4().hex}"
        named = rows.withColumn("in_part", F.col("part").cast("string")).hint("rebalance", F.col("in_part"))
        named.write.partitionBy("in_part").parquet(version)
        held = {k: v for k, v in self._tables.get(table, {}).items() if k not in set(parts)}
        held |= {x.removeprefix("in_part="): f"{version}/{x}" for x in self._names(version)}
        self._tables[table] = held
        return self.read(table, parts)

    def switch(self) -> None:
        """Make everything written so far the state that the next reader finds."""
        target = f"{self.home}/switches/{self._number:012d}.json"
        draft = self._path(f"{self.home}/drafts/{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path(f"{self.home}/switches"))
        out = self._fs.create(draft, True)
        out.write(json.dumps(self._tables).encode())
        out.close()
        if not self._fs.rename(draft, self._path(target)):
            raise RuntimeError(f"another run of this job wrote {target}")
        self._number += 1
