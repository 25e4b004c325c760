"""The corpus operators with their production parameters, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    exact_dedup, hard_negatives, language, lexical_search, minhash, nearest, packing, pieces, private_data, quality,
    simhash, toxicity)
from tagpulse.llm.byte_bpe import ByteBpe
from tagpulse.llm.common import in_fold
from tagpulse.llm.language_model import language_model_scores

#: The token after each document.
END_ID = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    return _table(spark, root, "labels").select(F.col("doc_id").alias("id"), F.col(label).alias("label"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, for a recall report of the index."""
    vectors = _table(spark, root, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = toxicity.learn_toxicity(docs.filter(~held_out), _labels(spark, root, "toxic").filter(~in_fold("id", 3, 1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def language_model(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = in_fold("doc_id", 5, 1)
    scored = language_model_scores(docs, docs.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed patterns' spans, and all spans."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", private_data.private_spans(docs, private_data.learn_spans(docs)).alias("r")).select("doc_id", "r.*")
    count = lambda kind: F.size(F.filter(F.split("fixed", ","), lambda s: s.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2("fixed", 256).alias("base_sha256"), "spans")


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    _, _, encode = pieces.piece_columns(spark, pieces.PieceModel.from_file(_tokenizer("piece_bpe_32k.model"), ranked=True))
    return (_table(spark, root, "documents").select("doc_id", encode("text").alias("r"))
            .select("doc_id", "r.ids", F.size("r.ids").alias("n_pieces"), "r.restored"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in few bits."""
    return simhash.near_duplicates(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack(_table(spark, root, "documents"), ByteBpe.from_file(_tokenizer("byte_bpe_50k.json")), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = quality.learn_quality(docs.filter(~held_out), _labels(spark, root, "quality").filter(~in_fold("id", 3, 1)))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, root, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.learn_languages(docs.filter(~held_out), language.read_pieces(_tokenizer("byte_bpe_multi_50k.tiktoken")))
    return (docs.select("doc_id", held_out.alias("held_out"), language.detect_language(docs, model).alias("r"))
            .select("doc_id", "held_out", "r.*"))


def shingle_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that have at least 85 % of their five-word shingles in common."""
    return minhash.near_duplicates(_table(spark, root, "documents"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find copies of it in the corpus."""
    return lexical_search.lexical_search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, after every seventh label is moved on by one to simulate noisy labels."""
    vectors = _table(spark, root, "embeddings")
    vectors = vectors.withColumn("label", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.hard_negatives(vectors, vectors.filter("vec_id % 50 = 0"))
