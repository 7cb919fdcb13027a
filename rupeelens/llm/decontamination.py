"""Benchmark passages inside documents, found by q-gram lemma filtering.

A passage of m characters that occurs in a text with at most k edits shares at
least m + 1 - q(k + 1) of its q-grams with it, all on k + 1 neighbouring
diagonals (place in the text minus place in the passage). So the shared
q-grams are counted in bands of 2(k + 1) diagonals, each overlapping the next
by half. A region whose count meets the bound is kept and then verified by
aligning the passage with it inside the band.

Benchmark items are cut into overlapping passages of two lengths. The long ones
find items quoted nearly whole, wherever the edits lie; the short ones find
parts: any 199 bytes of an item, about 35 English words, hold a whole one. Items
of under 50 bytes are too short for q-grams and have to occur exactly, as whole
words. Letter case and runs of white space make no difference. Items and texts
that are null or blank match nothing.

Rows of one character, as in rulers and tables, share each of their q-grams with
every place of a like row in an item. Where a text has too many such pairs, it
is searched in overlapping windows instead, each different one once: a passage
is aligned with a whole window if the two share enough q-grams, each counted as
often as it occurs in both. The result is the same.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
#: Lengths of long and short passages, and how far apart they start.
_LONG, _LONG_STEP = 400, 200
_SHORT, _SHORT_STEP = 150, 50
#: Shorter items have to occur exactly.
LEAST_CHARS = 50
_AT_ONCE = 1 << 20
_SLOTS = 1 << 20
#: Texts with more pairs of equal q-grams than this are searched in windows, which start this far apart.
_MOST_PAIRS = 200_000
_WINDOW_STEP = 512
_PLACE_BITS = 9  # a place in a passage
_BAND_BITS = 34  # a half band of diagonals, shifted by _BAND_ZERO to be positive
_BAND_ZERO = 1 << 33
#: Passages are indexed and sent to the tasks in blocks of about this many characters.
BLOCK_CHARS = 4_000_000


def normalise(text: str) -> bytes:
    """Lower-case text with single spaces, as UTF-8."""
    return " ".join(text.lower().split()).encode()


def _grams(data: np.ndarray) -> np.ndarray:
    """The q-gram at each place, its eight bytes read as one number."""
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, Q)).view(np.uint64).ravel()


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def edits_in_band(passage: np.ndarray, text: np.ndarray, width: int) -> int:
    """Fewest edits that turn ``passage`` into some part of ``text``, its start moving by at most ``width``.

    ``text`` has ``len(passage) + width`` places; row i of the alignment covers
    places i to i + width.
    """
    if passage.tobytes() in text.clip(0).astype(np.uint8).tobytes():
        return 0
    places = np.arange(width + 1)
    cost = np.zeros(width + 1, np.int64)
    for i, byte in enumerate(passage):
        below = np.append(cost[1:], cost[-1] + 1) + 1  # the passage's character is missing in the text
        cost = np.minimum(cost + (text[i : i + width + 1] != byte), below)
        cost = np.minimum.accumulate(cost - places) + places  # the text has characters in between
    return int(cost.min())


def _region(data: np.ndarray, start: int, size: int) -> np.ndarray:
    """``size`` bytes from ``start`` on, -1 where the text has none."""
    region = np.full(size, -1, np.int16)
    lo, hi = max(0, start), min(len(data), start + size)
    if lo < hi:
        region[lo - start : hi - start] = data[lo:hi]
    return region


def _word_edges(data: np.ndarray) -> np.ndarray:
    """For each place from 0 to the end: whether no word goes on across it.

    Words are made of ASCII letters and digits and of characters of two bytes.
    Those of three and more belong mostly to scripts without spaces.
    """
    two = (data >= 0xC3) & (data <= 0xDF)
    lower = data | 0x20
    word = two | ((lower >= 97) & (lower <= 122)) | ((data >= 48) & (data <= 57))
    word[1:] |= two[:-1]
    edges = np.ones(len(data) + 1, bool)
    edges[1:-1] = ~(word[:-1] & word[1:])
    return edges


def _end_keys(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """One number for the first and last eight bytes of the ``length`` bytes at each place."""
    size = min(Q, length)
    windows = np.lib.stride_tricks.sliding_window_view(data, size)
    key = np.zeros((2, len(at), Q), np.uint8)
    key[0, :, :size] = windows[at]
    key[1, :, :size] = windows[at + length - size]
    first, last = key.view(np.uint64)[..., 0]
    return first * np.uint64(0x9E3779B97F4A7C15) ^ last


class Phrases:
    """Short items, grouped by length, that are looked up as they stand."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.by_length: dict[int, dict[bytes, list[int]]] = {}
        for item, phrase in items:
            self.by_length.setdefault(len(phrase), {}).setdefault(phrase, []).append(item)
        self.keys = {
            n: np.unique(_end_keys(np.frombuffer(b"".join(known), np.uint8), np.arange(len(known)) * n, n))
            for n, known in self.by_length.items()
        }

    def search(self, data: np.ndarray) -> dict[int, int]:
        """item -> length, for every item that the text holds as whole words."""
        found: dict[int, int] = {}
        if not self.by_length or not len(data):
            return found
        text, edges = data.tobytes(), _word_edges(data)
        for lo in range(0, len(data), _AT_ONCE):
            starts = lo + np.flatnonzero(edges[lo : min(lo + _AT_ONCE, len(data))] & (data[lo : lo + _AT_ONCE] != 32))
            for n, known in self.by_length.items():
                at = starts[: np.searchsorted(starts, len(data) - n, "right")]
                at = at[edges[at + n]]
                if not len(at):
                    continue
                key, keys = _end_keys(data, at, n), self.keys[n]
                at = at[keys[np.minimum(np.searchsorted(keys, key), len(keys) - 1)] == key]
                for phrase in known.keys() & {text[i : i + n] for i in at.tolist()}:
                    found.update((item, n) for item in known[phrase])
        return found


def _parts(length: int) -> list[tuple[int, int]]:
    """Start and length of what is searched of a long passage: all of it, and its short passages."""
    last = length - _SHORT
    return [(0, length), *((start, _SHORT) for start in (*range(0, last, _SHORT_STEP), last) if last > 0)]


@dataclass
class PassageIndex:
    """Long passages with their q-grams, sorted, a bit table that rules out most others, and the short items."""

    items: list[int]
    passages: list[np.ndarray]
    error_rate: float
    phrases: Phrases

    def __post_init__(self):
        parts = [_parts(len(p)) for p in self.passages]
        self.n_parts = np.array([len(p) for p in parts], np.int64)
        self.first_part = np.cumsum(self.n_parts) - self.n_parts
        self.passage = np.repeat(np.arange(len(parts)), self.n_parts)
        self.start, self.length = np.array([part for p in parts for part in p], np.int64).reshape(-1, 2).T
        self.budget = np.floor(self.length * self.error_rate).astype(np.int64)
        self.least = np.maximum(1, self.length + 1 - Q * (self.budget + 1))
        self.least_of_any = np.minimum.reduceat(self.least, self.first_part) if parts else self.least
        grams = [_grams(p) for p in self.passages]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        sizes = np.array([len(g) for g in grams], np.int64)
        self.owner = np.repeat(np.arange(len(grams)), sizes)[order]
        self.place = (np.arange(len(gram)) - np.repeat(np.cumsum(sizes) - sizes, sizes))[order]
        self.known = np.zeros(_SLOTS, bool)
        self.known[_slot(gram)] = True
        # How many equal q-grams the same passage has before each one.
        new = np.ones(len(gram), bool)
        new[1:] = (self.gram[1:] != self.gram[:-1]) | (self.owner[1:] != self.owner[:-1])
        self.repeat = np.arange(len(gram)) - np.maximum.accumulate(np.where(new, np.arange(len(gram)), 0))

    def _shared(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """(passage, place in it, diagonal) of every q-gram that the text shares with a passage; None if they are too many."""
        entries, diagonals, pairs = [], [], 0
        for lo in range(0, max(0, len(data) - Q + 1), _AT_ONCE):
            grams = _grams(data[lo : lo + _AT_ONCE + Q - 1])
            at = np.flatnonzero(self.known[_slot(grams)])
            first = np.searchsorted(self.gram, grams[at], "left")
            n = np.searchsorted(self.gram, grams[at], "right") - first
            pairs += int(n.sum())
            if pairs > _MOST_PAIRS:
                return None
            entry = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
            entries.append(entry)
            diagonals.append(np.repeat(at + lo, n) - self.place[entry])
        none = np.zeros(0, np.int64)
        entry = np.concatenate(entries or [none])
        return self.owner[entry], self.place[entry], np.concatenate(diagonals or [none])

    def _search_windows(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, edits, characters) of parts within their edit budget, the longest of each passage and window."""
        most = int(self.budget.max())
        seen = set()
        for lo in range(0, len(data), _WINDOW_STEP):
            window = _region(data, lo - most, _WINDOW_STEP + _LONG + 2 * most)
            key = window.tobytes()
            if key in seen:
                continue
            seen.add(key)
            grams = _grams(window.clip(0).astype(np.uint8))
            grams, times = np.unique(grams[self.known[_slot(grams)]], return_counts=True)
            first = np.searchsorted(self.gram, grams, "left")
            n = np.searchsorted(self.gram, grams, "right") - first
            entry = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            entry = entry[self.repeat[entry] < np.repeat(times, n)]
            shared = np.bincount(self.owner[entry], minlength=len(self.passages))
            for p in np.flatnonzero(shared >= self.least_of_any).tolist():
                parts = range(self.first_part[p], self.first_part[p] + self.n_parts[p])
                best = None
                for part in parts:  # the whole passage comes first
                    k, start, length = int(self.budget[part]), int(self.start[part]), int(self.length[part])
                    if shared[p] < self.least[part] or (best and best[1] > length):
                        continue
                    width = _WINDOW_STEP + 2 * k
                    region = window[most - k : most - k + length + width]
                    edits = edits_in_band(self.passages[p][start : start + length], region, width)
                    if edits <= k and (not best or edits < best[0]):
                        best = edits, length
                    if best and not best[0]:
                        break
                if best:
                    yield p, *best

    def search(self, text: str) -> dict[int, tuple[int, int]]:
        """item -> (edits, characters) of its longest passage in the text within the edit budget, with the fewest edits."""
        data = np.frombuffer(normalise(text), np.uint8)
        found = {item: (0, n) for item, n in self.phrases.search(data).items()}
        if not self.passages:
            return found

        def add(passage: int, edits: int, length: int) -> None:
            item = self.items[passage]
            found[item] = min(found.get(item, (0, 0)), (edits, length), key=lambda f: (-f[1], f[0]))

        shared = self._shared(data)
        if shared is None:
            for leak in self._search_windows(data):
                add(*leak)
            return found
        owner, place, diagonal = shared
        # Most texts share too few q-grams with any passage, whatever the diagonals.
        some = (np.bincount(owner, minlength=len(self.passages)) >= self.least_of_any)[owner]
        if not some.any():
            return found
        owner, place, diagonal = owner[some], place[some], diagonal[some]
        # From here on, a q-gram stands once for every part that holds it.
        n = self.n_parts[owner]
        part = np.repeat(self.first_part[owner] - np.cumsum(n) + n, n) + np.arange(n.sum())
        place, diagonal = np.repeat(place, n) - self.start[part], np.repeat(diagonal, n) + self.start[part]
        inside = (place >= 0) & (place <= self.length[part] - Q)
        some = inside & (np.bincount(part[inside], minlength=len(self.least)) >= self.least)[part]
        owner, place, diagonal = part[some], place[some], diagonal[some]
        # Two neighbouring half bands make a band; each q-gram of a passage counts once in it.
        half = (owner << _BAND_BITS) + diagonal // (self.budget[owner] + 1) + _BAND_ZERO
        counted = np.unique(np.concatenate([half, half - 1]) << _PLACE_BITS | np.concatenate([place, place]))
        key, count = np.unique(counted >> _PLACE_BITS, return_counts=True)
        part = key >> _BAND_BITS
        enough = count >= self.least[part]
        for band, p in zip((key[enough] & (2 * _BAND_ZERO - 1)).tolist(), part[enough].tolist()):
            k = int(self.budget[p])
            start = (band - _BAND_ZERO) * (k + 1)
            width = 4 * k + 2  # the band, and k edits to either side
            passage = self.passages[self.passage[p]][self.start[p] : self.start[p] + self.length[p]]
            edits = edits_in_band(passage, _region(data, start - k, int(self.length[p]) + width), width)
            if edits <= k:
                add(int(self.passage[p]), edits, int(self.length[p]))
        return found


def _index(items: Iterator[tuple[int, str]], error_rate: float) -> PassageIndex | None:
    owners, passages, phrases = [], [], []
    for item, text in items:
        data = np.frombuffer(normalise(text), np.uint8)
        if len(data) >= LEAST_CHARS:
            for start in range(0, max(1, len(data) - _LONG_STEP), _LONG_STEP):
                owners.append(item)
                passages.append(data[start : start + _LONG])
        elif len(data):
            phrases.append((item, data.tobytes()))
    return PassageIndex(owners, passages, error_rate, Phrases(phrases)) if owners or phrases else None


def _blocks(benchmark: DataFrame, error_rate: float) -> Iterator[PassageIndex]:
    items = benchmark.where(F.col("item_id").isNotNull() & (F.length("text") > 0)).select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(1, math.ceil(chars / BLOCK_CHARS))
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        index = _index(((r["item_id"], r["text"]) for r in rows), error_rate)
        if index:
            yield index


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """(doc_id, item_id, edits, n_chars): every benchmark item with a passage in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A benchmark
    of any size is worked off in blocks of bounded size, each with one pass
    over the documents. Repeated document rows give repeated result rows.
    """
    schema = "doc_id long, item_id long, edits int, n_chars int"
    parts = []
    for index in _blocks(benchmark, error_rate):

        def leaks(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc, item, edits, n)
                    for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for item, (edits, n) in sorted(index.search(text.as_py() or "").items())
                ]
                columns = list(zip(*rows)) or [(), (), (), ()]
                types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "edits", "n_chars"]
                )

        parts.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(leaks, schema))
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of the benchmark, with all their columns.

    Items of one or two words and under 16 characters occur in texts that never
    saw the benchmark, so they reject nothing; ``find_leaks`` reports them.
    """
    text = F.trim(F.regexp_replace("text", r"\s+", " "))
    benchmark = benchmark.where((F.length(text) >= 16) | (F.size(F.split(text, " ")) > 2))
    for index in _blocks(benchmark, error_rate):

        def clean(batches: Iterator[pa.RecordBatch], index: PassageIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not index.search(text.as_py() or "") for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
