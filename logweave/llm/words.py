"""The words of a text, as every operator of this package counts them."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: Runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of UTF-8 ``data``, in lists that cover about ``size`` bytes each.

    ``bytes.split`` cuts at exactly the characters that ``WORD`` leaves out.  The
    blocks keep the word objects of a very long text from being alive at once.
    """
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):
            cut = _SPACE.search(data, end)
            end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end
