"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with all
their columns; the last one returns the sequences. ``run`` writes every stage's result to
the cluster's shared folder and reads it back for the next, so a lost executor costs one
stage's tasks and not the chain. At most two stages' results are kept at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, packing, quality, similar, tokens, toxicity
from tallyhouse.llm.jobs import GOOD_FROM, TOXIC_FROM
from tallyhouse.session import free_dir, fresh_dir


def _labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(name).alias("label"))


def _keep(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], column: str, wanted: Column) -> DataFrame:
    """The ``docs`` that are ``wanted`` by the ``column`` that ``operator`` adds; their own one of that name stays."""
    aside = f"{column} of the document"
    judged = operator(docs.withColumnRenamed(column, aside)).filter(wanted)
    return judged.drop(column).withColumnRenamed(aside, column).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = _labels(spark, folder, "quality")
    return _keep(docs, lambda d: quality.score_quality(d, labels), "quality", F.col("quality") >= GOOD_FROM)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not count as toxic."""
    labels = _labels(spark, folder, "toxic")
    return _keep(docs, lambda d: toxicity.score_toxicity(d, labels), "toxicity", F.col("toxicity") < TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, once.

    Documents are told apart by id and text together, since ids can be missing or repeated.
    One without an id is kept only where no copy of it has one.
    """
    key = F.xxhash64("doc_id", "text")
    ids = docs.select(key.alias("row"), F.col("doc_id").alias("id")).dropDuplicates(["row"])
    groups = similar.similar_documents(docs.select(key.alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").dropDuplicates(["row"])
    order = F.struct(F.isnull("id"), "id", "row")
    first = ids.join(groups, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    kept = docs.join(first, F.xxhash64(docs["doc_id"], docs["text"]) == first["row"], "left_semi")
    return kept.dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _keep(
        docs, lambda d: decontamination.find_benchmark_items(d, benchmark), "leaks", F.size("leaks") == 0
    )


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences of all documents."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_one_of_each),
    ("benchmark items", keep_unleaked),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of what all stages keep of ``folder``'s documents."""
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        if before:
            free_dir(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
