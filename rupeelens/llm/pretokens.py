"""The word split of byte-level BPE, and a memory-bounded memo for its pieces.

``split`` cuts a text into the pieces that byte-level BPE encodes one by one:
English contractions, runs of letters, of digits or of other signs with at
most one space before them, and white space. Joined together the pieces are
the text again.
"""

import re

import regex

#: The published split pattern, with white space as Unicode defines it.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_any = regex.compile(PATTERN).findall

# Up to U+02AF the three classes are short ranges, which the standard
# library's engine matches several times faster than Unicode properties.
_L = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-ʯ"
_N = r"0-9\xb2\xb3\xb9\xbc-\xbe"
_S = r"\t-\r \x85\xa0"
_latin = re.compile(
    rf" ?[{_L}]+|'(?:[stmd]|re|ve|ll)| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
).findall
_beyond_latin = re.compile(r"[^\x00-ʯ]").search


def split(text: str) -> list[str]:
    """The pieces of ``text`` in order."""
    return _any(text) if _beyond_latin(text) else _latin(text)


class Memo(dict):
    """``memo[key]`` is ``make(key)``, remembered for up to ``limit`` keys.

    A full memo starts over, so memory stays bounded however many distinct
    keys a task meets; values are only computed again, never lost.
    """

    def __init__(self, make, limit: int = 400_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value
