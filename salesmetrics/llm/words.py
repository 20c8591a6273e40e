"""Words of UTF-8 texts: runs of bytes other than ASCII white space."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` in order, in lists of about ``size`` bytes of text.

    Blocks end at white space, so that a very long text never turns into one list.
    """
    start = 0
    while start < len(data):
        space = SPACE.search(data, start + size)
        end = space.start() if space else len(data)
        yield data[start:end].split()
        start = end
