"""Near-duplicate groups by one-permutation MinHash, confirmed on full shingle sets.

A document is its set of word shingles. One hash of every shingle gives all
values of its signature: the upper bits pick a bin, and the bin keeps its
smallest hash. Empty bins borrow from a filled one, each in an order of its own
(optimal densification), so short texts are compared without bias. Bands of
the signature are the buckets in which candidates meet.

Documents with equal sets are one class from the start. The members of a
bucket are not paired with each other but with one centre, the member that
meets most others, which keeps the pairs proportional to the members. Where
linked groups still share a bucket afterwards, the members that could be
linked across are compared as well, so no link is lost. A member is out of the
question once too many of its shingles occur in no other candidate: that
bounds its similarity to every other document. The rest are compared by parity
bitmaps of their sets, whose differing bits can't outnumber the differing
shingles; only pairs that this leaves in doubt go on to the full sets.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeelens.llm.columns import once
from rupeelens.llm.components import connected

_BITS = 8
BINS = 1 << _BITS
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PIECE = 1 << 20

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_space = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_values = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word, from running sums of a polynomial over the bytes."""
    edge = np.flatnonzero(np.diff(_space[data], prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    size = 1 << max(12, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_values[_lower[data]] * _powers(int(_BASE), size)[: len(data)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * _powers(int(_INVERSE), size)[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``words`` words.

    Words are parted by ASCII white space, A-Z count as lower case. A text with
    fewer words is one shingle, one without words has none.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    found, lo = [], 0
    while lo < len(data):  # long texts in pieces that end at a space
        hi = lo + _PIECE
        while hi < len(data) and not _space[data[hi]]:
            hi += 1
        found.append(_word_hashes(data[lo:hi]))
        lo = hi
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes
    if len(hashes) < words:
        hashes = np.append(hashes, np.zeros(words - len(hashes), np.uint64))
    n = len(hashes) - words + 1
    shingles = np.zeros(n, np.uint64)
    for k in range(words):
        shingles = _mix(shingles * np.uint64(3) + hashes[k : k + n])
    return np.unique(shingles)


@lru_cache(maxsize=1)
def _lenders() -> np.ndarray:
    """For every bin, the order in which it asks the others for a value."""
    rng = np.random.default_rng(2)
    return np.array([rng.permutation(BINS) for _ in range(BINS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of every bin; empty bins borrow from the first filled one they ask."""
    bins = (shingles >> np.uint64(64 - _BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out = np.zeros(BINS, np.uint64)
    filled = np.zeros(BINS, bool)
    out[bins[first]] = shingles[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        lenders = _lenders()[empty]
        out[empty] = out[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    return out


def band_keys(shingles: np.ndarray, rows: int) -> np.ndarray:
    """One hash per band of ``rows`` signature values."""
    bands = BINS // rows
    values = signature(shingles)[: bands * rows].reshape(bands, rows)
    keys = np.arange(bands, dtype=np.uint64)
    for k in range(rows):
        keys = _mix(keys * np.uint64(3) + values[:, k])
    return keys.view(np.int64)


def _fingerprints(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): two hashes stand for the whole set."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, bands = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                sizes.append(len(shingles))
                a.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                b.append(int(_mix(shingles ^ _BASE).sum(dtype=np.uint64).view(np.int64)))
                bands.append(band_keys(shingles, rows) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(fingerprints, schema)


def _full_sets(docs: DataFrame, classes: DataFrame, words: int) -> DataFrame:
    """(doc, shingles) of the documents that stand for ``classes``, the set packed as binary."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array((shingle_set(t.as_py(), words).tobytes() for t in texts), pa.binary())

    # A doc_id that occurs with several texts stands for the class of any one of them.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(classes.select("doc"), "doc", "left_semi")
    return texts.dropDuplicates(["doc"]).select("doc", once(packed)("text").alias("shingles"))


def _own_shingles(sets: DataFrame) -> DataFrame:
    """(doc, own): how many shingles of each document occur in no other one of ``sets``."""

    def exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["shingles"].to_pylist()
            doc = np.repeat(batch["doc"].to_numpy(), [len(p) // 8 for p in packed])
            for lo in range(0, len(doc), _PIECE):
                some = np.frombuffer(b"".join(packed), np.int64)[lo : lo + _PIECE]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(doc[lo : lo + _PIECE])], ["shingle", "doc"])

    once_only = sets.mapInArrow(exploded, "shingle long, doc long").groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc").alias("doc"))
    return once_only.where(F.col("n") == 1).groupBy("doc").agg(F.count("*").alias("own"))


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of 2 to 4 bits a shingle, as 64-bit words; each shingle flips one bit."""
    size = 1 << max(6, (2 * len(shingles)).bit_length())
    flips = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def _bitmaps(sets: DataFrame) -> DataFrame:
    """(doc, bits) of ``sets``."""

    @F.arrow_udf("array<long>")
    def bitmaps(packed: pa.Array) -> pa.Array:
        return pa.array([parity_bits(np.frombuffer(p.as_py(), np.uint64)) for p in packed], pa.list_(pa.int64()))

    return sets.select("doc", once(bitmaps)("shingles").alias("bits"))


def _may_be_similar(a: str, b: str, sizes: Column, percent: int) -> Column:
    """Whether bitmaps ``a`` and ``b`` differ in no more bits than sets of these ``sizes`` (their sum) may in shingles."""

    def halved(bits: str) -> Column:
        half = F.floor(F.size(bits) / 2).cast("int")
        return F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))

    def alike(x: Column, y: Column) -> Column:
        differing = F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda n, more: n + more)
        return differing * (100 + percent) <= sizes * (100 - percent)

    one, other = F.size(a), F.size(b)
    return (
        F.when(one == other, alike(F.col(a), F.col(b)))
        .when(one == 2 * other, alike(halved(a), F.col(b)))
        .when(other == 2 * one, alike(F.col(a), halved(b)))
        .otherwise(True)
    )


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b, ...) whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("_b"))
    return pairs.join(left, "a").join(right, "b").where(once(similar)("_a", "_b")).select(pairs.columns)


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, rows: int = 6) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    doc_id that links reach, and ``kept`` marks the document that has it. Texts
    that are null or have no words are linked with nothing. Rows without a
    doc_id take no part: their component is null and they are kept. With 6
    rows a band, a pair at similarity 0.8 shares no bucket in 3 of a million
    cases.
    """
    prints = _fingerprints(docs, words, rows).checkpoint()
    with_words = prints.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = with_words.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")
    )
    classes = classes.checkpoint()
    placed = classes.select("doc", "n", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > 1)
    met = placed.join(shared, "bucket").checkpoint()
    sets = _full_sets(docs, met.select("doc").distinct(), words).checkpoint()
    # At most n - own shingles are shared with any other document, and the union has n at least.
    own = _own_shingles(sets)
    met = met.join(own, "doc", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")
    met = met.where(100 * F.col("common") >= percent * F.col("n")).checkpoint()

    weight = met.groupBy("doc").agg(F.sum("members").alias("weight"))
    centre = met.join(weight, "doc").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("doc"))).alias("best"))
    centre = centre.select("bucket", (-F.col("best.col2")).alias("a"))
    stars = met.select("bucket", F.col("doc").alias("b")).join(centre, "bucket").where(F.col("a") != F.col("b")).select("a", "b").distinct()
    groups = connected(_links(stars, sets, percent).checkpoint())

    # Buckets in which several groups, or documents without one, still meet.
    member = met.join(groups.select(F.col("node").alias("doc"), "component"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    mixed = member.groupBy("bucket").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi")).where(F.col("_lo") < F.col("_hi"))
    columns = ["doc", "n", "common", "component", "bits"]
    left_over = member.join(mixed, "bucket", "left_semi").join(_bitmaps(sets), "doc").select("bucket", *columns).checkpoint()
    one, other = (left_over.select("bucket", *(F.col(c).alias(f"{c}_{s}") for c in columns)) for s in "ab")
    most = F.least("common_a", "common_b")
    across = (
        one.join(other, "bucket")
        .where((F.col("component_a") < F.col("component_b")) & (100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)))
        .where(_may_be_similar("bits_a", "bits_b", F.col("n_a") + F.col("n_b"), percent))
        .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"), "component_a", "component_b")
        .distinct()
    )
    # Links across groups join whole groups, so only the groups' names are connected again.
    bridges = _links(across, sets, percent).select(F.col("component_a").alias("a"), F.col("component_b").alias("b")).distinct().checkpoint()
    named = classes.join(groups.select(F.col("node").alias("doc"), "component"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    if not bridges.isEmpty():
        merged = connected(bridges).select(F.col("node").alias("component"), F.col("component").alias("_merged"))
        named = named.join(merged, "component", "left").withColumn("component", F.coalesce("_merged", "component"))
    found = prints.drop("bands").join(named.select("set_a", "set_b", "component"), ["set_a", "set_b"], "left")
    in_class = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    component = F.when(in_class, F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
