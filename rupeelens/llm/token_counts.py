"""Token counts of whole texts under a byte-level BPE tokenizer, without making ids.

A text's token count is the sum over its distinct pre-tokens of how often each
occurs times how many pieces it has. The piece count of a pre-token does not
depend on the text, so it is worked out once and then joined to the frequencies
of every document that holds it. The join happens where the documents are: the
pairs of document and pre-token outnumber the documents several hundred times,
and shuffling them would move more than the texts themselves.

Special-token strings inside a text count as one token each, as the tokenizer
library treats them by default. Null and empty texts have no tokens.
"""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rupeelens.llm.columns import once
from rupeelens.llm.pretokens import Memo, split


class PieceCounter:
    """Counts tokens by a ``tokenizers`` JSON file (byte-level BPE)."""

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        specials = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None
        self.pieces = Memo(lambda pre: len(self.tokenizer.encode(pre, add_special_tokens=False).ids))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        between, found = [text], 0
        if self.specials and self.specials.search(text):
            between = self.specials.split(text)
            found = len(between) - 1
        frequency = Counter()
        for part in between:
            frequency.update(split(part))
        pieces = self.pieces
        return found + sum(n * pieces[pre] for pre, n in frequency.items())


@lru_cache(maxsize=1)
def _counter(tokenizer_json: bytes) -> PieceCounter:
    """A Python worker keeps the piece counts for its later tasks."""
    return PieceCounter(tokenizer_json)


def token_count(text: Column | str, tokenizer_json: bytes) -> Column:
    """Long column: tokens of each whole text (null: 0)."""

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(tokenizer_json).count
        for texts in batches:
            yield pa.array((count(text.as_py() or "") for text in texts), pa.int64())

    return once(counted)(text)


def count_tokens(docs: DataFrame, tokenizer_json: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``; columns of these names are replaced."""
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "n_tokens": token_count(text, tokenizer_json),
        }
    )
