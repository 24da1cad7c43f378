"""Arrow batches of texts, cut into runs of bounded size for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 18  # what is computed from a run takes many times its size


def text_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``run_bytes`` of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(ends, before + run_bytes, "right")))
        yield texts.slice(at, until - at)
        at = until
    # Workers outlive their tasks; what they hold on to would be missing elsewhere.
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array, line_feeds: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, each followed by line feeds, and
    where each text starts, with the total length last.  Null counts as empty."""
    ended = pc.binary_join_element_wise(pc.fill_null(texts, ""), "\n" * line_feeds, "").cast(pa.large_string())
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    if not len(ended):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]
