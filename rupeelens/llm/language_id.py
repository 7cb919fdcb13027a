"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long. A byte's
probability in a context comes from the counts seen there; a byte not seen
there escapes to the next shorter context, down to equal odds for all bytes
(escape method C, with the bytes already ruled out excluded). The counts are
frozen after training, so the code length of every byte in every kept context
is a constant: it is worked out once and stored as a row of a table. A text's
code length under each language is then an exact sum of looked-up values, and
the language that codes the text shortest wins.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeelens.llm.columns import once

#: Label of texts that are null or hold no letter.
UNDETERMINED = "und"

_START = 10  # texts are read as if line breaks stood before them
_AT_ONCE = 1 << 16  # bytes coded at a time: the work arrays take about 100 bytes each
_CLEAR = 2.7  # held-out clean texts need up to 2.3 times the labelled texts' 99th percentile, hexadecimal data 3 times
_SPARE_BITS = 64  # a few odd bytes in a very short text say nothing
_letters = re.compile(r"[^\W\d_]+").finditer


@dataclass
class ContextTrees:
    """Frozen context trees of all languages.

    ``pair`` maps the two bytes before a position to a pair number, ``row``
    adds the byte before them and gives the row of the longest kept context,
    ``bits`` holds the code length of each next byte in it for each language.
    Bytes that no training text holds cost the same everywhere and share the
    last column; ``column`` maps a byte to its own.
    """

    languages: list[str]
    pair: np.ndarray  # (65536,)
    row: np.ndarray  # (pairs, 256)
    column: np.ndarray  # (256,)
    bits: np.ndarray  # (rows * columns, languages)

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text; text i is ``data[offsets[i]:offsets[i + 1]]``."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        begin, end = int(offsets[0]), int(offsets[-1])
        for lo in range(begin, end, _AT_ONCE):
            hi = min(lo + _AT_ONCE, end)
            first = np.searchsorted(offsets, lo, "right") - 1
            last = np.searchsorted(offsets, hi, "left")
            starts = offsets[first:last]
            before = []
            for back in (1, 2, 3):
                b = np.full(hi - lo, _START, np.int64)
                skip = max(0, back - (lo - begin))
                b[skip:] = data[lo + skip - back : hi - back]
                for n in range(back):
                    at = starts + n - lo
                    b[at[(at >= 0) & (at < hi - lo)]] = _START
                before.append(b)
            row = self.row[self.pair[before[1] << 8 | before[0]], before[2]]
            cost = self.bits[row * (self.column.max() + 1) + self.column[data[lo:hi]]]
            inside = np.maximum(starts, lo) - lo
            filled = np.flatnonzero(np.diff(np.append(inside, hi - lo)))
            total[first + filled] += np.add.reduceat(cost, inside[filled], axis=0, dtype=np.float64)
        return total


def _grow(lower: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities in a context from those one byte shorter: seen bytes by count, the rest by escape."""
    distinct = np.count_nonzero(counts)
    if not distinct:
        return lower
    total = counts.sum() + distinct
    unseen = np.where(counts, 0.0, lower)
    left = unseen.sum()
    if left <= 0:
        return counts / counts.sum()
    return np.where(counts, counts / total, unseen * (distinct / total / left))


def build_trees(grams: dict[str, tuple[np.ndarray, np.ndarray]], min_count: int = 50) -> ContextTrees:
    """Context trees from each language's four-byte grams (big-endian ints) and their counts.

    Two- and three-byte contexts seen fewer than ``min_count`` times in all
    languages together are left to the shorter context.
    """
    languages = sorted(grams)

    def counts(width: int, least: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per language: contexts of ``width`` bytes and their (contexts, 256) next-byte counts.

        Contexts seen fewer than ``least`` times in all languages are left out
        before the tables are made, which keeps these small.
        """
        mask = (1 << 8 * width) - 1
        every = np.concatenate([grams[k][0] >> 8 & mask for k in languages])
        context, at = np.unique(every, return_inverse=True)
        kept = context[np.bincount(at, np.concatenate([grams[k][1] for k in languages])) >= least]
        out = []
        for language in languages:
            gram, n = grams[language]
            known = np.isin(gram >> 8 & mask, kept)
            gram, n = gram[known], n[known]
            context, at = np.unique(gram >> 8 & mask, return_inverse=True)
            table = np.zeros((len(context), 256), np.float32)
            np.add.at(table, (at, gram & 255), n)
            out.append((context, table))
        return out

    flat = np.full(256, 1 / 256)
    root = [_grow(flat, t[0] if len(t) else np.zeros(256)) for _, t in counts(0)]
    rows = []
    one = [dict(zip(c.tolist(), t)) for c, t in counts(1)]
    none = np.zeros(256)
    for byte in range(256):
        rows.append([_grow(root[k], one[k].get(byte, none)) for k in range(len(languages))])
    pair = np.arange(65536) & 255
    number = {}  # context -> its row
    for width in (2, 3):
        level = [dict(zip(c.tolist(), t)) for c, t in counts(width, min_count)]
        for context in sorted(set().union(*level)):
            shorter = context & ((1 << 8 * (width - 1)) - 1)
            parent = shorter if width == 2 else number.get(shorter)
            if parent is None:
                continue
            if width == 2:
                pair[context] = len(rows)
                number[context] = len(rows)
            else:
                number[1 << 24 | context] = len(rows)
            rows.append([_grow(rows[parent][k], level[k].get(context, none)).astype(np.float32) for k in range(len(languages))])
    pairs = 1 + pair.max()
    row = np.repeat(np.arange(pairs)[:, None], 256, axis=1)
    for context, at in number.items():
        if context >> 24:
            row[number[context & 0xFFFF], context >> 16 & 255] = at
    seen = np.unique(np.concatenate([grams[k][0] & 255 for k in languages]))
    unseen = np.setdiff1d(np.arange(256), seen)[:1]
    column = np.full(256, len(seen), np.int32)
    column[seen] = np.arange(len(seen))
    chosen = np.append(seen, unseen)
    bits = np.concatenate([np.array(r, np.float32)[:, chosen].T for r in rows])
    np.log2(bits, out=bits)
    np.negative(bits, out=bits)
    return ContextTrees(languages, pair.astype(np.int32), row.astype(np.int32), column, bits)


def _four_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(("\n\n\n" + "\n\n\n".join(t for t in texts.to_pylist() if t)).encode(), np.uint8).astype(np.uint32)
    gram, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
    return gram.astype(np.int64), n


def _labelled_sample(docs: DataFrame, text: str, lang: str, max_docs_per_language: int) -> DataFrame | None:
    """(lang, text) of at most about ``max_docs_per_language`` documents of each language, chosen by a hash of the text."""
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, max_docs_per_language / n))) for k, n in sizes.items()])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", max_docs_per_language: int = 3000) -> ContextTrees | None:
    """Context trees from labelled documents; None if there are none.

    At most about ``max_docs_per_language`` documents of each language are
    used, chosen by a hash of the text. Rows without text or label are ignored.
    """
    sample = _labelled_sample(docs, text, lang, max_docs_per_language)
    if sample is None:
        return None

    def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (pa.Table.from_batches([b.slice(lo, 500)]) for b in batches for lo in range(0, b.num_rows, 500)):
            for language in table["lang"].unique().to_pylist():
                gram, n = _four_grams(table.filter(pc.equal(table["lang"], language))["text"])
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(gram)), "gram": gram, "n": n})

    counted = sample.mapInArrow(gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    of_language = {k: table.filter(pc.equal(table["lang"], k)) for k in languages}
    return build_trees({k: (grams["gram"].to_numpy(), grams["n"].to_numpy()) for k, grams in of_language.items()})


def _has_letter(text: str) -> bool:
    return any(any(map(str.isalpha, found[0])) for found in _letters(text))


def language(text: Column | str, trees: ContextTrees | None) -> Column:
    """Struct column (lang_pred, score, bits) for each whole text.

    ``score`` is the share of the best language when code lengths are turned
    into odds at a quarter of their weight, since neighbouring bytes repeat
    each other's evidence. ``bits`` is the text's code length under that
    language. Texts that are null or have no letter, and all texts if there are
    no trees, get ``und``, 0 and infinity.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, bits: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.cast(pa.large_string())
            known = np.array([trees is not None and t.is_valid and _has_letter(t.as_py()) for t in texts], bool)
            names = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            bits = np.full(len(texts), np.inf)
            if known.any():
                texts = texts.filter(pa.array(known))
                _, offsets, data = texts.buffers()
                offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
                lengths = trees.code_lengths(np.frombuffer(data, np.uint8), offsets)
                best = lengths.argmin(axis=1)
                odds = np.exp2((lengths.min(axis=1, keepdims=True) - lengths) / 4)
                names[known] = np.array(trees.languages, object)[best]
                scores[known] = 1 / odds.sum(axis=1)
                bits[known] = lengths.min(axis=1)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(bits)], ["lang_pred", "score", "bits"])

    return once(identified)(text)


def most_bits_per_byte(docs: DataFrame, trees: ContextTrees, text: str = "text", lang: str = "lang") -> float:
    """Bits per byte beyond which a text is in none of the languages of ``trees``, from all labelled documents.

    It lies clearly above what 99 of 100 labelled texts need, so up to one
    wrongly labelled text in a hundred does not raise it.
    """
    labelled = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    needed = labelled.select((language(text, trees)["bits"] / F.octet_length(text)).alias("needed"))
    # Rounded, the values are few, however many documents there are.
    counts = needed.where(F.col("needed") < float("inf")).groupBy(F.round("needed", 3).alias("needed")).count()
    usual = counts.agg(F.percentile("needed", F.lit(0.99), F.col("count"))).first()[0]
    return _CLEAR * usual if usual is not None else 0.0


def has_language(text: str, trees: ContextTrees, most: float) -> Column:
    """Whether a text has letters and its best language codes it in about ``most`` bits per byte or less."""
    return language(text, trees)["bits"] <= most * F.octet_length(text) + _SPARE_BITS


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    found = docs.withColumn("_language", language(text, trees))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
