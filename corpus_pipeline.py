"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import exact_dedup, language, packing, private_data, simhash
from tagpulse.llm.byte_bpe import ByteBpe
from tagpulse.llm.common import shared_folder

END_ID = 1


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any letter, whose language can't be told; fills in a missing ``lang``.

    If no document has a ``lang`` to learn from, it stays null.
    """
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = language.learn_languages(docs, pieces)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language.detect_language(docs, model)["lang_pred"].alias("found"))
    return (found.filter(F.col("found") != language.UNDETERMINED)
            .select(*[F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each text, once if its row is repeated. Documents without an id stay."""
    found = exact_dedup.exact_duplicates(docs)
    ids = (found.filter("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
           .filter("not kept or n > 1"))
    single = docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.join(ids.filter("kept").select("doc_id"), "doc_id", "left_semi").select(
        F.struct(*docs.columns).alias("doc"), "doc_id", F.sha2(exact_dedup.normalised(F.col("text")), 256).alias("text_sha256"))
    kept = found.filter("kept").select("doc_id", "text_sha256")
    return single.union(repeated.join(kept, ["doc_id", "text_sha256"], "left_semi").dropDuplicates(["doc_id", "text_sha256"]).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates. Documents without an id stay."""
    dropped = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and corrects ``n_chars``."""
    masked = docs.withColumn("text", private_data.masked_text(docs, private_data.learn_spans(docs)))
    return masked.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences; one row for each piece, with its tokens."""
    return packing.pack(docs, ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), END_ID)


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact duplicates", drop_exact_duplicates),
    ("drop near duplicates", drop_near_duplicates),
    ("mask private data", mask_private_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder. Each writes a table that the next one reads.

    The tables lie in a new folder below the one that ``spark.checkpoint.dir`` names.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
