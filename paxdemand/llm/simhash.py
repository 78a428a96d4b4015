"""Near-duplicate documents by SimHash and a byte-position inverted index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from paxdemand.llm.components import connected_components
from paxdemand.llm.shared import join_groups, keep_rows, staged

#: Largest number of differing bits; fingerprints that near share at least 5 of their 8 bytes in place.
MAX_BITS = 3
MIN_SHARED_BYTES = 8 - MAX_BITS

#: Of any 5 of the 8 byte positions, 3 lie in one half. So fingerprints that share
#: 5 bytes share all three bytes of one of these triples.
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, ASCII letters in lower case.

    A bit is set where more than half of the shingles' XXH64 hashes (seed 42)
    have it. A text with fewer words is one shingle; without words it gives 0.
    """
    words = (text or "").encode().lower().split()  # bytes split at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    first, final = starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(first[at : at + (1 << 16)], final[at : at + (1 << 16)])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join the distinct fingerprints of one posting list into their groups.

    Looks at every pair that isn't joined yet, but gives a spanning forest: one
    link fewer than members, however many pairs are near.
    """
    links, rest = [], np.asarray(prints, np.int64)
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            at = stack.pop()
            differing = rest ^ at
            shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared_bytes >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
            links += [(int(at), int(x)) for x in rest[near]]
            stack += list(rest[near])
            rest = rest[~near]
    return links


def _link_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by posting; a list that spans batches is joined first."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(keys)) + 1
        bounds = np.concatenate(([0], edges, [len(keys)]))
        several = np.flatnonzero(np.diff(bounds) > 1)
        links = [x for i in several for x in near_links(prints[bounds[i] : bounds[i + 1]])]
        table = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(keys):
            continue
        if held and held[-1][0][-1] == keys[0] == keys[-1]:
            held.append((keys, prints))
            continue
        if held:
            keys, prints = (np.concatenate([*(h[i] for h in held), x]) for i, x in ((0, keys), (1, prints)))
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield linked(keys[:cut], prints[:cut])
        held = [(keys[cut:], prints[cut:])]
    if held:
        yield linked(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``MAX_BITS`` bits.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest doc_id
    of the group, for every row. Texts without words share fingerprint 0. An
    empty table gives an empty result.

    Equal fingerprints are one entry of the index, so exact copies cost nothing.
    An entry is in one posting list for each of ``TRIPLES``: byte positions and
    their bytes. Within a list, pairs that share enough bytes in place are
    verified bit by bit.
    """
    marked = staged(fingerprints(docs, shingle), "fingerprints")
    entries = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "index-entries")

    def byte(i: int):
        return F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(F.lit(255))

    keys = [
        F.lit(n << 24) + byte(i) * 65536 + byte(j) * 256 + byte(k) for n, (i, j, k) in enumerate(TRIPLES)
    ]
    postings = entries.select(F.explode(F.array(*keys)).alias("posting"), "fingerprint")
    links = postings.repartition("posting").sortWithinPartitions("posting").mapInArrow(_link_postings, "a long, b long")
    groups = connected_components(links)
    named = groups.join(entries, groups["node"] == entries["fingerprint"]).select("fingerprint", "root", "first_id")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = named.join(smallest, "root").select("fingerprint", "linked_id")
    ids = entries.join(linked, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("linked_id", "first_id").alias("component_id"))
    return join_groups(marked, staged(ids, "fingerprint-groups"), "fingerprint", "copies").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id; see ``shared.keep_rows``."""
    return keep_rows(docs, near_duplicate_groups(docs).where("doc_id = component_id"))
