"""One job per operator: each takes (spark, folder) and reads the folder's tables whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    extraction,
    language_model,
    manifest,
    neighbours,
    packing,
    quality,
    repeats,
    similar,
    tokens,
    toxicity,
)


TOXIC_FROM = 0.7  # documents of this toxicity or more count as toxic
GOOD_FROM = 0.3  # documents of this quality or more count as good


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A document's fold, from the checksum of its id as text (a null id: 0)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of the others' six sevenths."""
    docs = _table(spark, folder, "documents").withColumn("train", fold(7) != 2)
    scored = language_model.score_documents(docs)
    return scored.select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of the documents' labels are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learnt = labels.filter(fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, learnt).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a fifth of the documents' labels are held out."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learnt = labels.filter(fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, learnt).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens at every encoded length, with totals for each context limit."""
    return tokens.token_length_histogram(_table(spark, folder, "documents"), tokens.default_tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into power-of-two sequences, with a checksum of each piece's ids."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokens.default_tokenizer())
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar.similar_documents(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents repeat, with how much of each: one row per pair."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(docs, _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extraction.extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def proved_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in the dataset's manifest, and whether its copy still fits it.

    In the copy that is checked, a third of the texts have lost their capital letters.
    """
    docs = _table(spark, folder, "documents")
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(changed, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    proved = manifest.prove_rows(docs, columns, key="doc_id", group="lang", found={"text": text})
    siblings = F.replace(F.replace("proof", F.lit(manifest.OWN), F.lit("")), F.lit(manifest.UP), F.lit(""))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        F.col("found_root").alias("folded_root"),
        (F.col("found_root") == F.col("root")).alias("verified"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a checksum of what is left."""
    left = repeats.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return left.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
