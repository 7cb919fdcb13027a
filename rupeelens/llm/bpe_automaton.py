"""Byte-level BPE by a tokenization automaton, from the vocabulary file of the tokenizers library.

The words of a text are put into an automaton with one arc per byte. Every
merge is then a small rewiring of it, done once for all words, in the order of
the merge list: where an arc ``a`` is followed by an arc ``b``, the second one
is replaced by an arc ``ab`` that starts where the first one did. Each state
keeps exactly one arc that leads to it, so the automaton stays deterministic,
and when all merges are done the arcs that lead to the end of a word are its
tokens. This is exact for vocabularies whose tokens have one merge each, as
training makes them.

A word is encoded by table look-ups only: along the bytes to its last state,
and back over the arcs. Workers remember words for later texts, up to a limit,
and build the next automaton only for words they don't know.

Null text is treated as empty. Strings of special tokens inside a text are
those tokens, as the library has it by default.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.llm.columns import once
from rupeelens.llm.pretokens import split

_KNOWN_WORDS = 300_000
_CHARS_AT_ONCE = 1_000_000


def _printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class Merges:
    """Merge list and arc labels in the content of a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_json: bytes):
        source = json.loads(tokenizer_json)
        ids, bytes_of = source["model"]["vocab"], _printed_bytes()
        self.labels = {number: bytes(bytes_of[c] for c in token) for token, number in ids.items()}
        self.specials = {token["content"]: token["id"] for token in source["added_tokens"]}
        self.labels |= {number: content.encode() for content, number in self.specials.items()}
        self.of_byte = [ids[c] for c, _ in sorted(bytes_of.items(), key=lambda pair: pair[1])]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in source["model"]["merges"])
        self.steps = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self.rank = {left << 32 | right: rank for rank, (left, right, _) in enumerate(self.steps)}


class Automaton:
    """The tokenization automaton of some words."""

    def __init__(self, words: Iterable[bytes], merges: Merges):
        self.step: dict[int, int] = {}  # state * 256 + byte -> state
        self.source, self.label = [0], [-1]  # the one arc that leads to each state
        self._build(words, merges)

    def _build(self, words: Iterable[bytes], merges: Merges) -> None:
        step, source, label, of_byte = self.step, self.source, self.label, merges.of_byte
        # Arcs by their source, as linked lists; arc n leads to state end[n], and first arcs are numbered like their ends.
        first, end, other = [0], [0], [0]
        for word in words:
            state = 0
            for byte in word:
                at = state << 8 | byte
                following = step.get(at)
                if following is None:
                    following = step[at] = len(source)
                    source.append(state)
                    label.append(of_byte[byte])
                    end.append(following)
                    other.append(first[state])
                    first.append(0)
                    first[state] = following
                state = following

        rank_of, steps = merges.rank.get, merges.steps
        sites: dict[int, list[int]] = {}  # rank of a merge -> ends of the second arcs that it may replace
        for state in range(1, len(source)):
            rank = rank_of(label[source[state]] << 32 | label[state])
            if rank is not None:
                sites.setdefault(rank, []).append(state)
        ranks = list(sites)
        heapify(ranks)
        while ranks:
            rank = heappop(ranks)
            left, right, both = steps[rank]
            # From the start of the words on: of three equal tokens, the first two are joined.
            for state in sorted(sites.pop(rank)):
                middle = source[state]
                if label[state] != right or label[middle] != left:
                    continue  # an earlier merge took one of the arcs
                start = source[state] = source[middle]
                label[state] = both
                end.append(state)
                other.append(first[start])
                first[start] = len(end) - 1
                # The new arc may merge with the one before it, and with those after it.
                found = [(rank_of(label[start] << 32 | both), state)]
                arc = first[state]
                while arc:
                    if source[end[arc]] == state:
                        found.append((rank_of(both << 32 | label[end[arc]]), end[arc]))
                    arc = other[arc]
                for later, site in found:
                    if later in sites:
                        sites[later].append(site)
                    elif later is not None:
                        sites[later] = [site]
                        heappush(ranks, later)

    def encode(self, word: bytes) -> list[int]:
        """Token ids of one of the words."""
        state, step = 0, self.step
        for byte in word:
            state = step[state << 8 | byte]
        tokens = []
        while state:
            tokens.append(self.label[state])
            state = self.source[state]
        return tokens[::-1]


class Encoder:
    """Encodes whole texts to packed ids (32-bit, little-endian) and decodes them."""

    def __init__(self, tokenizer_json: bytes):
        self.merges = Merges(tokenizer_json)
        longest_first = sorted(self.merges.specials, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return split(text)
        parts = self.special.split(text)
        return [word for n, part in enumerate(parts) for word in ([part] if n % 2 else split(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        words = [self._words(text) for text in texts]
        new = set().union(*words).difference(self.known)
        if new:
            if len(self.known) > _KNOWN_WORDS:
                self.known.clear()
                new = set().union(*words)
            specials = self.merges.specials
            encoded = {word: word.encode() for word in new if word not in specials}
            automaton = Automaton(encoded.values(), self.merges)
            for word in new:
                ids = automaton.encode(encoded[word]) if word in encoded else [specials[word]]
                self.known[word] = b"".join([number.to_bytes(4, "little") for number in ids])
        return [b"".join(map(self.known.__getitem__, some)) for some in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the arcs, one after the other; bytes that are no UTF-8 give U+FFFD."""
        return b"".join(map(self.merges.labels.__getitem__, ids)).decode("utf-8", errors="replace")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: bytes) -> Encoder:
    """A Python worker keeps the words it knows for its later tasks."""
    return Encoder(tokenizer_json)


def _some_at_once(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of bounded length (or one text, if it is longer)."""
    some, chars = [], 0
    for text in texts:
        some.append(text.as_py() or "")
        chars += len(some[-1])
        if chars > _CHARS_AT_ONCE:
            yield some
            some, chars = [], 0
    yield some


def encode_documents(docs: DataFrame, tokenizer_json: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded``, the text that they give back.

    Columns of these names that ``docs`` already has are replaced. Null and
    empty texts have no ids and decode to the empty text.
    """

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer_json)
        for texts in batches:
            packed = [ids for some in _some_at_once(texts) for ids in encoder.encode(some)]
            ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)])
            flat = np.frombuffer(b"".join(packed), "<i4")
            decoded = [encoder.decode(flat[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))
            yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["token_ids", "decoded"])

    encoded = docs.withColumn("_encoded", once(both_ways)(text))
    return encoded.withColumns({"token_ids": F.col("_encoded.token_ids"), "decoded": F.col("_encoded.decoded")}).drop("_encoded")
