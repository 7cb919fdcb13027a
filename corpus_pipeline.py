"""Prepares a corpus for language-model training in five stages.

Toxic documents go, then those without a recognisable language, then all but
one of every group of near copies, then those that quote a benchmark; what is
left is encoded. ``run`` writes every stage's result as Parquet in the shared
checkpoint folder and starts the next stage from there, so that a lost
executor costs one stage at most.

All stages but the last return the columns of their input. Empty texts are not
toxic, but they have no language. Rows without a doc_id stay if their text does.
"""

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.llm import bpe_transducer, decontamination, language_id, near_duplicates, toxicity
from rupeelens.llm.queries import tokenizer_file
from rupeelens.sources.warehouse import checkpoint_root

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold, learned from ``labels``."""
    checkpoint_root(spark)
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity("text", model) < TOXIC_FROM)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; without labelled documents to learn from, all stay.

    Texts without letters go, and so do those that no language's contexts fit,
    such as encoded data, random letters and foreign scripts.
    """
    trees = language_id.train(docs)
    return docs.where(language_id.has_language("text", trees, language_id.most_bits_per_byte(docs, trees))) if trees else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group, the one with the smallest doc_id."""
    checkpoint_root(spark)
    groups = near_duplicates.group_near_duplicates(docs)
    kept = groups.where(F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull())).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, and whether decoding these gives the text again."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return bpe_transducer.encode_documents(docs, ranks, keep_decoded=False, remember=200_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")

    def stage(docs: DataFrame, named: tuple) -> DataFrame:
        name, function = named
        function(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return reduce(stage, STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
