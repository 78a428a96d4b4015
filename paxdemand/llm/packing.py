"""Pack documents into token sequences, similar documents together.

Each document's tokens are projected to a few dimensions; a Hilbert curve
through that space gives the order. Sequences are cut along the curve, so that
neighbours share a sequence.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from paxdemand.llm.shared import staged
from paxdemand.llm.words import ragged, slices, word_numbers

DIMENSIONS, BITS = 3, 16


#: A word of Latin letters with ASCII marks after it; the two parts have tokens of their own.
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


class WordTokenizer:
    """Token ids by a lower-casing tokenizer that never joins words across white space.

    Encodes each distinct part of a word once and keeps it; with more than ``most``
    parts it starts anew, which bounds its memory.
    """

    def __init__(self, path: str, most: int = 500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])  # of the parts by number

    def _encode(self, words: list[str]) -> None:
        """Learn letter-only words: many in one text, told apart by the tokens that close a word."""
        for at in range(0, len(words), 10_000):
            part = words[at : at + 10_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, np.uint32)
            stops = np.flatnonzero(self.closes[ids]) + 1
            if len(stops) == len(part):
                self._keep(part, ids, stops)
            else:
                self._encode_each(part)

    def _encode_each(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self._keep(words, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(ids) for ids in found], dtype=np.int64))

    def _keep(self, words: list[str], ids: np.ndarray, stops: np.ndarray) -> None:
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ends.frombytes((len(self.ids) + stops).tobytes())
        self.ids.frombytes(ids.tobytes())

    def learn(self, words: list[str]) -> np.ndarray:
        """The numbers of distinct parts of words."""
        new = [w for w in words if w not in self.number]
        if len(self.number) + len(new) > self.most:
            self.forget()
            new = words
        if new:
            self._encode([w for w in new if w.isalpha()])
            self._encode_each([w for w in new if not w.isalpha()])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in order, and the number of ids of each text."""
        codes, counts, distinct = word_numbers(texts)
        plain = pc.extract_regex(distinct, _PLAIN)  # null for other words
        letters = pc.utf8_lower(pc.fill_null(pc.struct_field(plain, "letters"), ""))
        parts = pa.concat_arrays([letters, pc.coalesce(pc.struct_field(plain, "marks"), distinct)]).dictionary_encode()
        numbers = self.learn(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        pairs = numbers[parts.indices.to_numpy()].reshape(2, -1).T.ravel()
        known, ends = np.array(self.ids), np.array(self.ends)
        sizes = np.diff(ends)[pairs]
        ids, sizes = known[ragged(ends[pairs], sizes)], sizes.reshape(-1, 2).sum(axis=1)
        starts, lengths = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        total = np.concatenate(([0], np.cumsum(lengths)))
        stops = np.cumsum(counts)
        return ids[ragged(starts, lengths)], total[stops] - total[stops - counts]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker; its words serve all of the worker's tasks."""
    return WordTokenizer(path)


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with unsigned coordinates below ``2 ** bits``.

    Undoes, bit by bit from the top, the turns and mirrorings of the curve's
    cells, then interleaves the coordinates' bits and takes the Gray code's rank.
    """
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> shift & 1).astype(bool)
            swap = np.where(mirrored, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(mirrored, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    gray = np.zeros(len(points), np.int64)
    for shift in range(bits - 1, -1, -1):
        for c in x:
            gray = gray << 1 | (c >> shift & 1)
    step = 1
    while step < bits * len(x):
        gray ^= gray >> step
        step *= 2
    return gray


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``place`` on the curve and ``ids`` (little-endian unsigned 32-bit) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        hashed = np.random.default_rng(7).standard_normal((1 << 16, DIMENSIONS)).astype(np.float32)
        for part in slices(batches, 3000):
            if len(part):
                ids, counts = encoder.encode(part.column(1))
                stops = np.cumsum(counts)
                ids = np.insert(ids, stops, end_id)
                starts = np.concatenate(([0], (stops + np.arange(1, len(stops) + 1))[:-1])).astype(np.int64)
                vectors = np.add.reduceat(hashed[ids & 0xFFFF], starts, axis=0) / np.sqrt(counts + 1)[:, None]
                cells = (np.tanh(vectors / 8) / 2 + 0.5) * ((1 << BITS) - 1)
                flat = ids.astype("<u4")
                bodies = [flat[a : a + n + 1].tobytes() for a, n in zip(starts, counts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(hilbert_key(cells.astype(np.int64))), pa.array(bodies, pa.binary())],
                    ["doc_id", "place", "ids"],
                )

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, place long, ids binary")


PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Fills sequences in order; each holds at most ``size`` ids."""

    def __init__(self, size: int, first_sequence: int):
        self.size, self.sequence = size, first_sequence
        self.waiting: list[tuple] = []  # document, start, ids, all ids of the document
        self.held = 0

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        start = 0
        while start < len(ids):
            part = ids[start : start + self.size - self.held]
            self.waiting.append((doc, start, part, len(ids)))
            self.held += len(part)
            start += len(part)
            if self.held == self.size:
                yield from self.emit(self.size)

    def emit(self, size: int) -> Iterator[tuple]:
        """One sequence of the first ``size`` waiting ids."""
        offset = 0
        while offset < size:
            doc, start, ids, total = self.waiting.pop(0)
            part = ids[: size - offset]
            if len(part) < len(ids):
                self.waiting.insert(0, (doc, start + len(part), ids[len(part) :], total))
            yield doc, start, len(part), zlib.crc32(part.tobytes()), total, self.sequence, offset
            offset += len(part)
        self.held -= size
        self.sequence += 1

    def close(self) -> Iterator[tuple]:
        """The rest, in sequences whose lengths are powers of two and so need no padding."""
        while self.held:
            yield from self.emit(1 << self.held.bit_length() - 1)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack the token ids of every row of ``docs`` into sequences.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A
    document's ids are those of its whole text and ``end_id``; a null or empty
    text has only ``end_id``. Returns a row for each piece of a document:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Repeated
    rows are packed as often as they come; an empty table gives an empty result.

    Tasks take ranges of the curve. Equal documents lie at the same place, so the
    document's id is part of the order and their range can be cut.
    """
    tokens = staged(tokenised(docs, tokenizer, end_id), "token-ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokenizer.cache_clear()  # this worker may have tokenised before; packing needs no words
        packer = Packer(size, TaskContext.get().partitionId() << 33)

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            kinds = [id_type, *[pa.int64()] * 6]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.column(0).type
            pairs = zip(batch.column(0).to_pylist(), batch.column(1))
            yield batch_of([p for doc, ids in pairs for p in packer.add(doc, np.frombuffer(ids.as_buffer(), "<u4").copy())])
        yield batch_of(list(packer.close()))

    id_name = tokens.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in PIECES.split(", "))]
    ordered = tokens.repartitionByRange("place", F.xxhash64("doc_id")).sortWithinPartitions("place", F.xxhash64("doc_id"))
    return ordered.select("doc_id", "ids").mapInArrow(run, f"doc_id {id_name}, {PIECES}")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` in sequences of 4096 tokens; the tokenizer is in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
