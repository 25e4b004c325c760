"""Fixed schemas of the landed logs and readers for them.

Every table lands as Parquet named ``<table>.parquet`` (a file or a folder of files) under a root
folder; posts may also land as JSON lines. Readers always pass the fixed schema, so a file with other columns or types is rejected
instead of silently widening the table, and a stream never needs schema inference.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "posts": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "post_refs": T.StructType([
        T.StructField("post_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("ref_post_id", T.LongType()),
    ]),
    "messages": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.BinaryType()),
    ]),
    "telemetry": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("code", T.IntegerType()),
    ]),
    "device_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("volume", T.DoubleType()),
    ]),
    "connections": T.StructType([
        T.StructField("conn_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("closed_at", T.TimestampType()),
    ]),
    "track_terms": T.StructType([
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
    ]),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of one landed table with its fixed schema (Parquet or JSON lines)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(root, name, fmt))


def read_posts(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
               stamp_arrival: bool = False) -> DataFrame:
    """Posts landed at ``path`` (a file or folder) as a batch or streaming DataFrame.

    Feeds that deliver no arrival time can have ``received_at`` stamped with the time the row is
    read (``stamp_arrival``), which is the clock the live trend job windows by.
    """
    schema = SCHEMAS["posts"]
    reader = (spark.readStream if streaming else spark.read).schema(schema).format(fmt)
    posts = reader.load(path)
    if stamp_arrival:
        posts = posts.withColumn("received_at", F.coalesce(F.col("received_at"), F.current_timestamp()))
    return posts


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such path. Any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def check_landed_schema(spark: SparkSession, root: str, name: str) -> None:
    """Reject a landed table if any of its files does not carry the fixed schema (names and types).

    Only the footer of each file is read, several at a time. Raises ``ValueError`` naming the file
    and the differing columns.
    """
    want = {f.name: f.dataType for f in SCHEMAS[name].fields}

    def check(file: str) -> None:
        have = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        bad = [n for n, kind in want.items() if have.get(n) != kind]
        extra = [n for n in have if n not in want]
        if bad or extra:
            raise ValueError(f"landed {name} does not match its schema in {file}: "
                             f"wrong or missing {bad}, unexpected {extra}")

    files = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)).inputFiles()
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, files))


def read_landed_stream(spark: SparkSession, folder: str, name: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land in ``folder``.

    Files are picked up oldest first. A landed table may be one ``<name>.parquet`` file or a folder
    of part files; a file source cannot be pointed at a single file, so a single file is read
    through its parent folder with a glob filter.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)
    return reader.load(path)
