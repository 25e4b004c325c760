"""Exact deduplication by sorting contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import SPACES, cut_lineage

#: Leading characters that order texts before a hash of their whole content does.
HEAD_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, the row with the same text that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after `normalised`. Sampled splitters deal the rows into
    ranges of (leading characters, content hash), each range is sorted externally by the whole text, and
    neighbours that compare equal in full form a group, whose smallest id stays. Splitters hold only the
    leading characters and the hash, so long texts do not burden the driver.

    A text with many copies would fill one range. Copies are counted by content hash first (combined
    before the shuffle), and a text with more than a quarter of a task's share of all rows is cut into
    slices by its ids; there are fewer such texts than four times the number of tasks, which bounds what
    is broadcast. The slices of a text meet again by its SHA-256, one row each.

    Null texts equal empty ones. Of rows repeated under the smallest id, one stays. Rows without an id
    only stay if no equal text has one. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    rows = rows.withColumn("content", F.xxhash64("body"))
    share = max(docs.count() / (4 * tasks), 1.0)
    common = (rows.groupBy("content").agg(F.count("*").alias("n")).filter(F.col("n") > share)
              .select("content", F.ceil(F.col("n") / share).alias("slices")))
    rows = (rows.join(F.broadcast(common), "content", "left")
            .withColumn("slice", F.when(F.col("slices").isNull(), F.lit(-1))
                        .otherwise(F.pmod(F.xxhash64("doc_id"), F.col("slices"))))
            .select("doc_id", "body", "content", "slice", F.substring("body", 1, HEAD_CHARS).alias("head")))
    ranges = rows.repartitionByRange(tasks, "head", "content", "slice")
    equal = Window.partitionBy("head", "content", "slice", "body")
    first = equal.orderBy(F.col("doc_id").asc_nulls_last())
    found = ranges.select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"), (F.col("slice") >= 0).alias("sliced"),
        F.min("doc_id").over(equal).alias("low"), F.count("*").over(equal).alias("n"),
        (F.row_number().over(first) == 1).alias("is_first"))
    found = cut_lineage(found)
    whole = (found.filter("sliced and is_first").groupBy("text_sha256")
             .agg(F.min("low").alias("whole_low"), F.sum("n").alias("whole_n")))
    keep = F.when(F.col("sliced"), F.col("whole_low")).otherwise(F.col("low"))
    return (found.join(F.broadcast(whole), "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.when(F.col("sliced"), F.col("whole_n")).otherwise(F.col("n")).alias("group_size"),
                    (F.col("is_first") & F.col("low").eqNullSafe(keep)).alias("kept"), "text_sha256"))
