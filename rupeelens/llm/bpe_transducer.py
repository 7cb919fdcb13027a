"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

The merge ranks are compiled into a transducer that reads a piece byte by byte
and emits tokens as soon as no further byte can change them. Its states are
determinised lazily: a state is created when a text first reaches it, and from
then on a byte costs one lookup.

The construction rests on two properties of BPE. The encoding of a prefix of a
piece is a prefix of tokens plus one last token, and a sequence of tokens is
an encoding exactly when each two neighbours stay apart under the merges. So
the token that ends at a position is the only one that fits the token ending
where it starts. A start stays open while the bytes since it begin a longer
token; what lies before the point that all open starts share is final. The
bytes still pending are never more than the longest token.

Encoded documents are little-endian unsigned 32-bit ids, as training shards
store them. Null text is treated as empty.
"""

import base64
import codecs
from bisect import insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rupeelens.llm.columns import once
from rupeelens.llm.pretokens import Memo, split

_REMEMBERED = 600_000
_TEXTS_AT_ONCE = 200
_EDGE_LIMIT = 20_000
_SHUT = -1  # no token begins with the bytes since this start
_NONE = -1  # no token ends here
_IDS_AT_ONCE = 65_536


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The merge ranks in the content of a ``.tiktoken`` file: a base64 token and its rank per line."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge(piece: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """BPE by its definition: join the neighbours of lowest rank (under ``below``) until none can be joined."""
    none = len(ranks) if below is None else below
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        found = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        rank = min(found)
        if rank >= none:
            break
        at = found.index(rank)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def _start(node: int, token: int, since: int) -> int:
    return node << 40 | token + 1 << 12 | since


class Transducer:
    """Encodes pieces by the merge ranks; ``encode`` returns packed ids.

    A state lists the places where a token may start, first to last: (trie node
    of the bytes read since, token that ends there, index of the start of that
    token), packed into one number to keep states small. The node is ``_SHUT``
    where no longer token can begin any more.
    """

    def __init__(self, ranks: dict[bytes, int], state_limit: int = 250_000):
        self.ranks, self.state_limit = ranks, state_limit
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Trie of all tokens: node * 256 + byte -> next node, above the rank + 1 of the token that ends there.
        self.child: dict[int, int] = {}
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                at = node << 8 | byte
                node = self.child.setdefault(at, len(self.child) + 1 << 28) >> 28
            self.child[at] = node << 28 | rank + 1
        self.halves = Memo(lambda token: merge(token, ranks, ranks[token]), _EDGE_LIMIT)
        self.first_edges = Memo(lambda token: self._edges(token, 0), _EDGE_LIMIT)
        self.last_edges = Memo(lambda token: self._edges(token, -1), _EDGE_LIMIT)
        self.apart = Memo(lambda pair: self._apart(self.tokens.get((pair >> 32) - 1, b""), self.tokens[pair & 0xFFFFFFFF]), state_limit)
        self._restart()

    def _restart(self) -> None:
        self.states: list[tuple[int, ...]] = [(_start(0, _NONE, 0),)]
        self.number = {self.states[0]: 0}
        self.step: dict[int, int] = {}  # state * 256 + byte -> state
        self.emits: dict[int, bytes] = {}  # the same key -> packed ids, where a step makes some final
        self.rest: dict[int, bytes] = {}  # state -> packed ids of what is pending at the end of a piece

    def _edges(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one edge of ``token`` while it is merged: each part and the rank that ends it."""
        edges = [(token, len(self.ranks))]
        while len(token) > 1:
            rank, token = self.ranks[token], self.halves[token][side]
            edges.append((token, rank))
        return edges[::-1]

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as two tokens when they stand side by side.

        Merges run in order of rank, so the parts at the border are followed
        upwards; a merge across it wins if it comes before the next merge on
        either side (the leftmost first where ranks are equal).
        """
        if len(self.halves[right]) > 2:
            return False  # the merges never build this token
        if not left:
            return True
        lasts, firsts = self.last_edges[left], self.first_edges[right]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lasts[i], firsts[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_until and across <= b_until:
                return False
            if i + 1 == len(lasts) and j + 1 == len(firsts):
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _advance(self, state: int, byte: int) -> int:
        """Determinise the step from ``state`` over ``byte``: find the next state and the ids that became final."""
        starts, live = [], []
        ending = None
        for k, packed in enumerate(self.states[state]):
            node, before, since = packed >> 40, (packed >> 12 & 0xFFFFFFF) - 1, packed & 0xFFF
            if node != _SHUT:
                child = self.child.get(node << 8 | byte)
                node = _SHUT if child is None else child >> 28
                if node != _SHUT:
                    token = (child & 0xFFFFFFF) - 1
                    live.append(k)
                    if token != _NONE and ending is None and self.apart[before + 1 << 32 | token]:
                        ending = (0, token, k)
            starts.append((node, before, since))
        live.append(len(starts))
        starts.append(ending)
        # Go back from every open start until their trails meet; what lies before is final.
        kept = []
        while len(live) > 1:
            k = live.pop()
            kept.append(k)
            back = starts[k][2]
            if back not in live:
                insort(live, back)
        k = final = live[0]
        emitted = []
        while k:
            emitted.append(starts[k][1])
            k = starts[k][2]
        kept.append(final)
        kept.reverse()
        place = {k: n for n, k in enumerate(kept)}
        node, before, _ = starts[final]
        key = [_start(node, _NONE if node == _SHUT else before, 0)]
        for k in kept[1:]:
            node, token, since = starts[k]
            key.append(_start(node, token, place[since]))
        key = tuple(key)
        following = self.number.setdefault(key, len(self.states))
        if following == len(self.states):
            self.states.append(key)
        self.step[state << 8 | byte] = following
        if emitted:
            self.emits[state << 8 | byte] = self._pack(emitted)
        return following

    def _pack(self, backwards: list[int]) -> bytes:
        return b"".join([token.to_bytes(4, "little") for token in reversed(backwards)])

    def _rest(self, state: int) -> bytes:
        starts, tokens = self.states[state], []
        k = len(starts) - 1
        while k:
            tokens.append((starts[k] >> 12 & 0xFFFFFFF) - 1)
            k = starts[k] & 0xFFF
        out = self.rest[state] = self._pack(tokens)
        return out

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece, four little-endian bytes each."""
        if len(self.states) > self.state_limit:
            self._restart()
        state, out = 0, b""
        for byte in piece:
            edge = state << 8 | byte
            state = self.step.get(edge) or self._advance(state, byte)
            if edge in self.emits:
                out += self.emits[edge]
        rest = self.rest.get(state)
        return out + (self._rest(state) if rest is None else rest)


def decode(ids: Iterable[np.ndarray], vocabulary: dict[int, bytes]) -> Iterator[str]:
    """Text of a stream of id arrays, as far as each makes whole characters.

    A character may be spread over several tokens and arrays: the incremental
    UTF-8 state machine holds its first bytes back until the rest arrives.
    Bytes that are no UTF-8 give U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    for some in ids:
        yield machine.decode(b"".join(map(vocabulary.__getitem__, some.tolist())))
    yield machine.decode(b"", final=True)


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes, remember: int) -> tuple[Memo, dict[int, bytes]]:
    """Piece -> packed ids, and id -> bytes; a Python worker keeps them for its later tasks."""
    transducer = Transducer(parse_ranks(rank_file), remember * 5 // 12)
    return Memo(lambda piece: transducer.encode(piece.encode()), remember), transducer.tokens


def encode_column(text: Column | str, rank_file: bytes) -> Column:
    """Binary column of the packed ids of each whole text, by the content of a ``.tiktoken`` file."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = _encoder(rank_file, _REMEMBERED)[0].__getitem__
        for texts in batches:
            yield pa.array((b"".join(map(ids, split(text.as_py() or ""))) for text in texts), pa.binary())

    return once(encoded)(text)


def _text(packed: bytes, vocabulary: dict[int, bytes]) -> str:
    ids = np.frombuffer(packed, "<u4")
    some = (ids[i : i + _IDS_AT_ONCE] for i in range(0, len(ids), _IDS_AT_ONCE))
    return "".join(decode(some, vocabulary))


def decode_column(ids: Column | str, rank_file: bytes) -> Column:
    """String column of the text that packed ids stand for (null: null)."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = {rank: token for token, rank in parse_ranks(rank_file).items()}
        for arrays in batches:
            yield pa.array((_text(x.as_py(), vocabulary) if x.is_valid else None for x in arrays), pa.string())

    return once(decoded)(ids)


def encode_documents(
    docs: DataFrame, rank_file: bytes, text: str = "text", keep_decoded: bool = True, remember: int = _REMEMBERED
) -> DataFrame:
    """``docs`` with ``ids`` (packed), ``n_tokens`` and ``decoded``, the text that the ids give back.

    Without ``keep_decoded`` there is ``round_trip`` instead, which says whether
    that text is the same; long texts then need not leave the worker. Null text
    counts as empty. Columns of these names that ``docs`` already has are
    replaced. A worker keeps the ids of up to ``remember`` words, at about half
    a kilobyte each with all that belongs to them; fewer take more time.
    """
    column = "decoded: string" if keep_decoded else "round_trip: boolean"

    @F.arrow_udf(f"struct<ids: binary, {column}>")
    def both_ways(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, vocabulary = _encoder(rank_file, remember)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.slice(start, _TEXTS_AT_ONCE).to_pylist()]
                ids = [b"".join(map(known.__getitem__, split(t))) for t in texts]
                back = (_text(some, vocabulary) for some in ids)
                second = pa.array(back, pa.string()) if keep_decoded else pa.array((a == b for a, b in zip(back, texts)), pa.bool_())
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), second], ["ids", column.split(":")[0]])

    encoded = docs.withColumn("_encoded", once(both_ways)(text))
    n_tokens = (F.length("_encoded.ids") / 4).cast("long")
    name = column.split(":")[0]
    return encoded.withColumns({"ids": F.col("_encoded.ids"), "n_tokens": n_tokens, name: F.col(f"_encoded.{name}")}).drop("_encoded")
