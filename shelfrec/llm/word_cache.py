"""A bounded per-process memory of encoded words.

Natural text repeats its words, so tokenizers whose tokens never cross certain
boundaries need to encode each distinct part once and can join the results.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from itertools import islice

MAX_WORDS = 1 << 20


class WordCache:
    """Encoded parts of texts as bytes; forgets half of them when full, so memory is bounded."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]) -> None:
        self.encode = encode
        self.known: dict[str, bytes] = {}

    def codes(self, parts: Collection[str]) -> list[bytes]:
        """The code of each of ``parts``, which are distinct."""
        new = [part for part in parts if part not in self.known]
        if len(self.known) + len(new) > MAX_WORDS and self.known:
            # frequent words turn up early, so the oldest half is worth keeping
            self.known = dict(islice(self.known.items(), MAX_WORDS // 2))
            new = [part for part in parts if part not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        return [self.known[part] for part in parts]

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The joined codes of each text, given as the list of its parts."""
        distinct = set().union(*texts)
        codes = dict(zip(distinct, self.codes(distinct), strict=True))
        return [b"".join(map(codes.__getitem__, parts)) for parts in texts]
