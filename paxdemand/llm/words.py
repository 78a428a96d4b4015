"""Look at each distinct word of a batch of texts once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, which bounds what a task holds for them.

    A Python worker outlives its tasks, so it gives back what Arrow has kept for reuse.
    """
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
    pa.default_memory_pool().release_unused()


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split texts at ASCII white space.

    Returns the word number of every word in order, the number of words of each
    text (0 for null) and the distinct words by number. White space at either end
    of a text counts as next to an empty word.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten().dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False), counts, words.dictionary


def batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """As ``word_numbers``, without empty words and with the distinct words in a list."""
    codes, counts, words = word_numbers(texts)
    distinct = words.to_pylist()
    if "" in distinct:  # at the ends of texts with outer white space
        real = codes != distinct.index("")
        owner = np.repeat(np.arange(len(counts)), counts)
        codes, counts = codes[real], np.bincount(owner[real], minlength=len(counts))
    return codes, counts, distinct


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges ``starts[i] .. starts[i] + lengths[i]``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
