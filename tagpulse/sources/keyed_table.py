"""A stored table with one row for each key, kept current by merging rows into it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.sources.tables import read_if_present


class KeyedTable:
    """Rows lie in Parquet folders by bucket of their key; a small file lists the folders of one version.

    A merge reads only the buckets that its rows belong to and writes these anew, into a folder of its own.
    Then the file of the next version appears, in one step. A job that dies at any point before leaves the
    table as it was, and merging the same rows again is safe if ``one_per_key`` allows it. One job merges
    at a time. A reader can go on with the version that it opened until the merge after the next one ends.

    ``one_per_key`` reduces rows of this ``schema`` to one for each key, for example the latest. There should
    be enough ``buckets`` for one to fit a task; the number can't change later.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 one_per_key: Callable[[DataFrame], DataFrame], buckets: int = 64) -> None:
        self.spark, self.path, self.schema, self.key = spark, path, schema, key
        self.one_per_key, self.buckets = one_per_key, buckets
        self._written: list[tuple[int, str]] = []

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _newest(self) -> tuple[int, dict[int, str]]:
        """The newest version and its folder for each bucket that has rows."""
        versions = read_if_present(self.spark, f"{self.path}/versions", "version int, bucket int, folder string")
        newest = versions and versions.agg(F.max("version")).first()[0]
        if newest is None:
            return 0, {}
        return newest, {r["bucket"]: r["folder"] for r in versions.where(F.col("version") == newest).collect()}

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/rows/{f}/bucket={b}" for b, f in sorted(folders.items())])

    def read(self) -> DataFrame:
        """The newest version; empty before the first merge."""
        return self._rows(self._newest()[1])

    def merge(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table; afterwards it holds ``one_per_key`` of the old and the new ones."""
        version, folders = self._newest()
        rows = rows.select(*self.schema.names)
        touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}
        if not touched:
            return
        current = self._rows({b: f for b, f in folders.items() if b in touched})
        folder = uuid.uuid4().hex
        (self.one_per_key(current.unionByName(rows)).withColumn("bucket", self._bucket()).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/rows/{folder}"))
        self._publish(version + 1, folders | dict.fromkeys(touched, folder))
        self._written.append((version + 1, folder))
        self._drop_outdated(version - 1, set(folders.values()))

    def _publish(self, version: int, folders: dict[int, str]) -> None:
        rows = [(bucket, folder) for bucket, folder in folders.items()]
        (self.spark.createDataFrame(rows, "bucket int, folder string").coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions/version={version}"))

    def _drop_outdated(self, before: int, needed: set[str]) -> None:
        """Delete what this object wrote for versions up to ``before``, but for folders that the last two still use."""
        outdated = [(v, f) for v, f in self._written if v <= before]
        for version, folder in outdated:
            self._delete(f"{self.path}/versions/version={version}")
            if folder not in needed:
                self._delete(f"{self.path}/rows/{folder}")
        kept = [(0, f) for v, f in outdated if f in needed]
        self._written = kept + [w for w in self._written if w[0] > before]

    def _delete(self, path: str) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop, True)
