"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on toxic text, one on ordinary text. Both hold short
entries behind a common mark: the toxic one the word beginnings that toxic
training documents use significantly more often, the ordinary one the words
most ordinary documents share. A text is read in windows of one word behind
the same mark, and each window is compressed with either dictionary. The
fewer bytes the toxic dictionary needs compared with the ordinary one, the
closer the window is to toxic text.

What a text's distances say is calibrated on whole training documents: one
toxic-looking window is common in long ordinary texts, several are not. A
logistic regression weighs how many windows lie at small, middle and large
distances against the number of words. Its log-odds are the score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeelens.llm.columns import once
from rupeelens.llm.pretokens import Memo

_MARK = b"word: "
_TAIL = b" 0123456789"
_STEM = 4
_LEAST_RATIO, _LEAST_GAIN = 2.0, 15.0  # of dictionary entries: log of the frequency ratio, and twice the log-likelihood gain
_BANDS = (1, 3, 5)  # least bytes saved by windows at small, middle and large distances
_words = re.compile(r"[^\W\d_]+").findall


@dataclass(frozen=True)
class ToxicityModel:
    """Entries of both dictionaries, the weights of a text's features (a constant first), and the log-odds of any text."""

    toxic: tuple[bytes, ...]
    ordinary: tuple[bytes, ...]
    weights: tuple[float, ...]
    prior: float


def _compressor(entries: tuple[bytes, ...]):
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_BTLAZY2,
        min_match=4,
        window_log=18,
        hash_log=15,
        chain_log=16,
        search_log=11,
        target_length=64,
        write_content_size=False,
        write_dict_id=False,
    )
    content = b"".join(_MARK + entry for entry in reversed(entries)) + _MARK
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


def distance_by_word(toxic: tuple[bytes, ...], ordinary: tuple[bytes, ...]) -> Memo:
    """word -> bytes that the toxic dictionary saves on its window (0 if none)."""
    near_toxic, near_ordinary = _compressor(toxic), _compressor(ordinary)

    def distance(word: str) -> int:
        window = _MARK + word.encode() + _TAIL
        return max(0, len(near_ordinary(window)) - len(near_toxic(window)))

    return Memo(distance)


def _features(text: str, by_word: Memo) -> list[float]:
    """Windows at each band of distances and words of a text, on a logarithmic scale, after a constant."""
    words = _words(text.lower())
    saved = Counter(map(by_word.__getitem__, words))
    found = [0, 0, 0]
    for distance, n in saved.items():
        if distance:
            found[sum(distance >= least for least in _BANDS) - 1] += n
    return [1.0, *map(math.log1p, found), math.log1p(len(words))]


def fit_logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, held near zero where classes are fully apart."""
    weights = np.zeros(features.shape[1])
    shrink = 0.01 * np.eye(len(weights))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = (features * (p * (1 - p))[:, None]).T @ features + shrink
        weights += np.linalg.solve(slope, features.T @ (toxic - p) - shrink @ weights)
    return weights


def _stems(text: str) -> set[str]:
    """Beginnings of the text's words from four letters on, and whole words with a space behind them."""
    words = set(_words(text.lower()))
    return {word[:n] for word in words for n in range(_STEM, len(word))} | {word + " " for word in words}


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_docs_per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """(toxic, text) of at most about ``max_docs_per_class`` documents of each class, and how many each class has in all."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["n"] for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for toxic, n in sizes.items():
        share = F.when(F.col("toxic") == toxic, F.lit(min(1.0, max_docs_per_class / n))).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # Two classes of bounded size: the ids fit in a broadcast.
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    return sample, sizes


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 4000,
    toxic_entries: int = 400,
    ordinary_entries: int = 3000,
) -> ToxicityModel | None:
    """Fit the model on documents (doc_id, text) that ``labels`` (doc_id, toxic 0/1) covers.

    At most about ``max_docs_per_class`` documents of each class are used,
    chosen by a hash of the id; the share of toxic documents comes from all
    labels, so it does not depend on that limit. Repeated labels of a document
    count once, the toxic one first. Returns None unless both classes have
    documents.
    """
    sample, sizes = _labelled_sample(docs, labels, max_docs_per_class)

    def stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                found = Counter()
                for label, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                    if label == toxic:
                        found[""] += 1  # the number of documents
                        found.update(_stems(text))
                yield pa.RecordBatch.from_pydict(
                    {"stem": pa.array(found.keys(), pa.string()), "toxic": pa.array([found[k] * toxic for k in found], pa.int64()),
                     "ordinary": pa.array([found[k] * (1 - toxic) for k in found], pa.int64())}
                )

    counted = (
        sample.mapInArrow(stem_counts, "stem string, toxic long, ordinary long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .checkpoint()
    )
    total = counted.where(F.col("stem") == "").first()
    if total is None or not total["toxic"] or not total["ordinary"]:
        return None
    t, o, n = F.col("toxic"), F.col("ordinary"), F.col("toxic") + F.col("ordinary")
    ratio = F.log((t + 0.5) / (total["toxic"] + 1)) - F.log((o + 0.5) / (total["ordinary"] + 1))
    # Likelihood ratio of "the classes differ" to "they don't": it ranks a stem that only toxic
    # documents have above one that some group of copies makes a little more frequent among them.
    share = total["toxic"] / (total["toxic"] + total["ordinary"])
    gain = 2 * (t * F.log(t / (n * share)) + F.when(o > 0, o * F.log(o / (n * (1 - share)))).otherwise(0))
    stems = counted.where(F.col("stem") != "")
    toxic = stems.where((t >= 3) & (ratio > _LEAST_RATIO) & (gain > _LEAST_GAIN)).orderBy(gain.desc(), "stem").limit(toxic_entries)
    ordinary = stems.where(F.col("stem").endswith(" ") & (F.col("ordinary") > 0)).orderBy(F.desc("ordinary"), "stem").limit(ordinary_entries)
    entries = [tuple(r["stem"].encode() for r in rows.select("stem").collect()) for rows in (toxic, ordinary)]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = distance_by_word(*entries)
        for batch in batches:
            found = [_features(text, by_word) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"].cast(pa.int64()), "features": pa.array(found, pa.list_(pa.float64()))})

    # Five numbers for each document of the bounded sample.
    seen = sample.mapInArrow(features, "toxic long, features array<double>").collect()
    labels_seen = np.array([row["toxic"] for row in seen], float)
    weights = fit_logistic(np.array([row["features"] for row in seen]), labels_seen)
    # The constant takes in the sample's share of toxic documents; the prior stands for the true one.
    weights[0] -= math.log(labels_seen.sum() / (1 - labels_seen).sum())
    return ToxicityModel(*entries, tuple(weights.tolist()), math.log(sizes[1] / sizes[0]))


def toxicity(text: Column | str, model: ToxicityModel | None) -> Column:
    """Double column: how likely each whole text is toxic, from 0 to 1.

    Null texts and those without words get the share of toxic labels; without
    a model every text gets 0.
    """

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_word = distance_by_word(model.toxic, model.ordinary) if model else {}

        def score(text: str) -> float:
            if not model:
                return 0.0
            found = _features(text, by_word)
            odds = model.prior + (sum(w * x for w, x in zip(model.weights, found)) if found[-1] else 0.0)
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))

        for texts in batches:
            yield pa.array((score(t.as_py() or "") for t in texts), pa.float64())

    return once(scored)(text)


def score_documents(docs: DataFrame, model: ToxicityModel | None, text: str = "text", reject_from: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``reject_from`` on); columns of these names are replaced."""
    scored = docs.withColumn("score", toxicity(text, model))
    return scored.withColumn("predicted", (F.col("score") >= reject_from).cast("int"))
