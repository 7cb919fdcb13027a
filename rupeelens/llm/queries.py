"""The training-data operators applied to whole tables.

Every function takes the session and the folder that holds the tables
(``documents``, ``pages``, ``embeddings``, ``labels``, ``benchmark``,
``conversations``) and returns one result row per document, page, query or
link. Tokenizer files are read from the folder named by ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rupeelens.llm import bpe_automaton, bpe_transducer, chat_format, decontamination, language_id, url_filter, vector_search
from rupeelens.llm import main_text as pages_text
from rupeelens.llm import near_duplicates as near
from rupeelens.llm import toxicity as tox
from rupeelens.llm import token_counts as counts
from rupeelens.sources.warehouse import checkpoint_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe_transducer.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bpe_automaton_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document under the English vocabulary, with digests of its ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe_automaton.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 1,024 tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def _fold(folds: int) -> Column:
    """Stable fold of a document by its id; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of four is held out of the training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    trees = language_id.train(docs.where(_fold(4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of three is held out of the training."""
    checkpoint_root(spark)
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = tox.train(docs, labels.where(_fold(3) != 1))
    return tox.score_documents(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document quotes, with the edits between them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, _table(spark, folder, "benchmark")).distinct()


#: Hosts and paths whose pages are wanted or unwanted for certain.
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers, message by message."""
    return chat_format.rotate_perspectives(_table(spark, folder, "conversations"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text, with its length in characters."""
    found = pages_text.extract_main_text(_table(spark, folder, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, on a grid of 1/256."""
    checkpoint_root(spark)
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(usable).select(F.col("vec_id").alias("id"), x.alias("vector"))
    return vector_search.nearest(vectors, vectors.where(F.col("id") % 50 == 0))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, on shingles of four words."""
    checkpoint_root(spark)
    return near.group_near_duplicates(_table(spark, folder, "documents"), words=4)
