"""Exact deduplication of documents by an extendible-hash index on shared files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paxdemand.llm.shared import SPACES, discard, keep_rows, staged
from paxdemand.llm.words import slices

#: The directory never looks at more than this many leading bits of a key.
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def bucket_directory(counts: dict[int, int], bucket_rows: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """Directory of an extendible hash: slot -> first slot of its bucket.

    ``counts`` has the number of keys per value of their first ``max_depth``
    bits. The directory doubles while a bucket holds more than ``bucket_rows``
    keys; a bucket splits only where it is overfull, so several slots may share
    one.
    """
    buckets, depth = [(0, 0, sum(counts.values()))], 0
    while depth < max_depth and any(rows > bucket_rows for _, _, rows in buckets):
        depth, split = depth + 1, []
        for prefix, bits, rows in buckets:
            if rows <= bucket_rows:
                split.append((prefix, bits, rows))
                continue
            shift = max_depth - bits - 1
            low = sum(counts.get(k, 0) for k in range(2 * prefix << shift, 2 * prefix + 1 << shift))
            split += [(2 * prefix, bits + 1, low), (2 * prefix + 1, bits + 1, rows - low)]
        buckets = split
    return [prefix << depth - bits for prefix, bits, _ in buckets for _ in range(1 << depth - bits)]


def bucket_of(key: Column, directory: list[int]) -> Column:
    """The bucket that a key's leading bits lead to."""
    depth = len(directory).bit_length() - 1
    slot = F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)
    return F.element_at(F.lit(directory), slot + 1)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the copies within each batch: one entry for each text, with the ids of its rows."""
    number = TaskContext.get().partitionId() << 33
    for part in slices(batches, 10_000):
        texts = part.column(2).dictionary_encode()
        codes = texts.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(codes, kind="stable")
        first = np.flatnonzero(np.diff(codes[order], prepend=-1))
        ids = pa.ListArray.from_arrays(pa.array([*first, len(order)], pa.int32()), part.column(0).take(pa.array(order)))
        entry = pa.array(np.arange(number, number + len(first)))
        number += len(first)
        yield pa.RecordBatch.from_arrays([entry, part.column(1).take(pa.array(order[first])), texts.dictionary, ids], ["entry", "key", "body", "ids"])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over a bucket's entries in order of their keys: entries of one key form chains, one for each text."""
    columns = ["entry", "keep_id", "group_size", "text_sha256"]

    def closed(chains: dict[bytes, list]) -> Iterator[tuple]:
        for body, members in chains.items():
            ids = [i for _, i, _ in members if i is not None]
            found = min(ids) if ids else None, sum(n for *_, n in members), hashlib.sha256(body).hexdigest()
            yield from ((entry, *found) for entry, *_ in members)

    at, chains, kind = None, {}, pa.int64()
    for batch in batches:
        kind, done = batch.column(3).type, []
        bodies = batch.column(2).cast(pa.binary())
        for entry, key, body, keep, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), bodies, batch.column(3).to_pylist(), batch.column(4).to_pylist()):
            if key != at:
                done += closed(chains)
                at, chains = key, {}
            chains.setdefault(body.as_py(), []).append((entry, keep, n))  # compares bytes where hashes are equal
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (pa.int64(), kind, pa.int64(), pa.string()))], columns)
    if chains:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*closed(chains)), (pa.int64(), kind, pa.int64(), pa.string()))], columns)


def exact_duplicates(docs: DataFrame, bucket_rows: int = 10_000, key: Column | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with the copy that stays.

    Texts are equal when identical after ``normalised``. Returns ``doc_id``,
    ``keep_id`` (smallest doc_id of the equal texts), ``group_size``, ``kept``
    and ``text_sha256``. Null and empty texts are equal to each other. Rows that
    repeat a doc_id with an equal text are all marked kept. Other columns are
    ignored; an empty table gives an empty result.

    Each text has a 64-bit key; ``key`` may give another one, over ``body``. Tasks
    first combine the copies that they read together, so a text that a third of
    all rows share sends one entry for thousands of rows. The directory sends
    entries to their bucket's owner, which chains those of one key and compares
    their bytes. What it finds goes into index files, from which each entry's rows
    take it: one to one, however many copies a text has.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    hashed = hashed.select("doc_id", (F.xxhash64("body") if key is None else key).alias("key"), "body")
    entries = staged(hashed.mapInArrow(_entries, f"entry long, key long, body string, ids array<{id_type}>"), "text-entries")
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    counts = {r[0]: r[1] for r in entries.groupBy(prefix).count().collect()}  # 65,536 rows at most
    bucket = bucket_of(F.col("key"), bucket_directory(counts, bucket_rows))
    dealt = entries.repartition(bucket).sortWithinPartitions("key").select("entry", "key", "body", F.array_min("ids"), F.size("ids"))
    index = staged(dealt.mapInArrow(_chains, f"entry long, keep_id {id_type}, group_size long, text_sha256 string"), "text-index")
    found = entries.select("entry", "ids").join(index, "entry").withColumn("doc_id", F.explode("ids"))
    copies = staged(
        found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"), "text-copies"
    )
    discard(entries)
    discard(index)
    return copies


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier one's text, over the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose text an earlier one has; see ``shared.keep_rows`` for odd rows."""
    return keep_rows(docs, exact_duplicates(docs).where("kept"))
