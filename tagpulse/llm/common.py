"""Helpers that several corpus operators share."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII white space, the separator of words throughout this package.
SPACES = r"[\x20\x09-\x0D]+"


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for the rows whose CRC-32 of the id, written as text, leaves ``fold`` modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % folds == fold


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting gets a temporary folder; a cluster without it is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's `shared_folder`, so that lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def _first_by_hash(ids: DataFrame, rows: int) -> DataFrame:
    """The ``rows`` distinct ids of each label that come first by a hash of the id: id, label.

    No task sees a whole label: from an estimate of its distinct ids follows a bound on the hash below which
    about twice the wanted ids lie, and only those are ranked. A label with few ids is ranked whole.
    """
    place = F.xxhash64("id") / F.lit(2.0 ** 64) + 0.5
    sizes = ids.groupBy("label").agg(F.approx_count_distinct("id", 0.05).alias("size"))
    near = (ids.join(F.broadcast(sizes), "label").filter(place * F.col("size") <= 2 * rows + 100)
            .select("id", "label").distinct())
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    return near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= rows).select("id", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The texts of at most ``per_label`` ids of each label: columns label, text.

    ``labels`` has the columns id and label, of which few are distinct; rows with a null in either are left
    out. The choice follows a hash of the id, so it is the same in every run and independent of the order
    and the layout of the rows. Ids are picked first; only the picked rows carry their texts any further.
    """
    picked = _first_by_hash(labels.filter("id is not null and label is not null").select("id", "label"), per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    return texts.join(F.broadcast(picked), "id").select("label", "text")


def hashed_sample(docs: DataFrame, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of ``rows`` ids, or of all if there are fewer, chosen by a hash of the id: id, text."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")
    picked = _first_by_hash(texts.select("id", F.lit(0).alias("label")), rows).select("id")
    return texts.join(F.broadcast(picked), "id")
