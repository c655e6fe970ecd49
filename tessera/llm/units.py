"""Cut texts where byte-level tokenizers always cut them, and remember what each part encodes to.

The split patterns of byte-level tokenizers never let a token run from a
visible character into white space.  A text therefore encodes to the joined
encodings of its units, each a run of white space with the visible characters
after it.  Words repeat, so a task encodes most units only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# Unicode white space; Python's \s also has the four separators 1C to 1F, tokenizers don't.
UNIT = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
INNER_SPACE = re.compile(r"\s \s|\s \Z|\0")


def units_of(text: str) -> list[str]:
    """The text in parts that encode independently; cutting at single spaces is the quick way for most texts."""
    if INNER_SPACE.search(text):
        return UNIT.findall(text)
    return text.replace(" ", "\0 ").split("\0") if text else []


class UnitMemo:
    """Encodes texts unit by unit; ``encode`` turns a list of units into their packed 32-bit ids.

    At most ``limit`` short units are remembered; then the memo starts anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def packed_ids(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit numbers."""
        return self.packed_texts([text])[0]

    def packed_texts(self, texts: list[str]) -> list[bytes]:
        """``packed_ids`` of each text; what is new in any of them is encoded in one go."""
        cut = list(map(units_of, texts))
        found = [list(map(self.known.get, units)) for units in cut]
        new = list({u for units, own in zip(cut, found) if None in own for u, ids in zip(units, own) if ids is None})
        fresh = dict(zip(new, self.encode(new))) if new else {}
        packed = [b"".join([fresh[u] if ids is None else ids for u, ids in zip(units, own)] if None in own else own)
                  for units, own in zip(cut, found)]
        if fresh:
            if len(self.known) > self.limit:
                self.known.clear()
            self.known.update((u, ids) for u, ids in fresh.items() if len(u) < 64)
        return packed
