"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those
that go on; the last one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm.exact_duplicates import exact_duplicate_groups
from segmentum.llm.language import UNKNOWN, identify_languages
from segmentum.llm.mixing import mix_sources
from segmentum.llm.near_duplicates import near_duplicate_groups
from segmentum.llm.packing import pack_documents
from segmentum.sources.storage import materialise, scratch_path

#: Decisions about up to so many documents (16 MB) are sent to every executor.
BROADCAST_IDS = 1_000_000


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in `dropped`, which is broadcast if small."""
    ids = materialise(dropped.select("doc_id").distinct(), scratch_path(docs.sparkSession, "dropped"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its language; drop those without any letter, which have none.

    Documents that have a language keep it; the others get the predicted one.
    Only `und` with a score of 0 rejects a document.  Without labels to learn
    from, every document with a letter stays as it is.
    """
    found = materialise(identify_languages(docs, F.lit(False)), scratch_path(spark, "languages"))
    kept = _without(docs, found.where((F.col("lang_pred") == UNKNOWN) & (F.col("score") == 0)))
    missing = docs.where("lang is null").select("doc_id").distinct()
    names = (found.where(F.col("lang_pred") != UNKNOWN).join(missing, "doc_id", "left_semi")
             .groupBy("doc_id").agg(F.max("lang_pred").alias("_predicted")))
    if missing.count() <= BROADCAST_IDS:
        names = F.broadcast(names)
    return (kept.join(names, "doc_id", "left").withColumn("lang", F.coalesce("lang", "_predicted"))
            .select(docs.columns))


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return _without(docs, exact_duplicate_groups(docs).where("not kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources to reach the weights of the mix, in its order."""
    return (mix_sources(docs).repartition("mix_block").sortWithinPartitions("mix_block", "mix_order")
            .select(docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences that keep to the order of the mix."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, in_order=True).drop("ids")


STAGES = [
    ("language", known_language),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus, each to the written result of the last."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), scratch_path(spark, name))
    return docs
