"""Words of whole Arrow batches of texts, without a Python object for each word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and where each text's words begin and end.

    Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``; a NULL or blank text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    pieces = lists.flatten()
    filled = pc.not_equal(pieces, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    return pieces.filter(filled), before[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)]


def letters_and_digits(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and every other ASCII character but a-z and 0-9 as a space.

    One table look-up over the batch's bytes; characters beyond ASCII stay as they are.
    """
    texts = pc.fill_null(texts, "")
    validity, offsets, data = texts.buffers()
    table = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
    changed = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    return pa.Array.from_buffers(texts.type, len(texts), [validity, offsets, changed], offset=texts.offset)
