"""Remove passages that repeat an earlier one, to the byte, across all documents.

Strings of ``LENGTH`` bytes are put into buckets by a q-gram, and buckets are refined
as suffix arrays are built with bucket pointers: each place points to its bucket,
and a bucket is sorted by the pointers of later places, which are updated and used
again for longer strings.

The first bucket must be the same for equal strings wherever they stand. It is that of
their anchor: the q-gram with the smallest hash among those that the string
holds. Neighbouring strings mostly share it, and move together as one run. Hashes only
decide where strings meet; which of them are equal is decided by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from paxdemand.llm.shared import discard, join_groups, staged
from paxdemand.llm.words import ragged, slices

LENGTH, GRAM = 100, 32
#: Identifiers of single bytes.
_BYTES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
#: Bytes looked at together; a run and its anchors fit into the margin.
_SLICE, _MARGIN = 1 << 17, 256
#: Runs compared together, about 150 bytes each.
_ROWS = 10_000
#: The place of a text that repeats an earlier one from end to end.
_WHOLE = -1


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the q-grams that start at each position."""
    gram = _BYTES[data]
    for width in (1, 2, 4, 8, 16):
        later = gram[width:]
        gram = gram[:-width] * np.uint64(0x9E3779B97F4A7C15)
        gram += later
        gram ^= gram >> np.uint64(29)
        gram *= np.uint64(0xC2B2AE3D27D4EB4F)
        gram ^= gram >> np.uint64(32)
    return gram


def anchored_runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: first start, further starts, hash of the anchor.

    ``inside`` tells for each position whether a string starts there that stays
    within its document.
    """
    found = []
    for at in range(0, len(data), _SLICE):
        low, high = max(0, at - _MARGIN), at + _SLICE + _MARGIN
        part = data[low:high]
        if len(part) < LENGTH:
            continue
        gram = gram_hashes(part)
        bits = np.uint64(20)
        least = (gram >> bits << bits) | np.arange(len(gram), dtype=np.uint64)  # of equal ones the first
        for width in (1, 2, 4, 8, 16, 32):
            least = np.minimum(least[:-width], least[width:])
        rest = LENGTH - GRAM + 1 - 64
        least = np.minimum(least[:-rest], least[rest:])
        anchor = np.where(inside[low : low + len(least)], (least & np.uint64((1 << 20) - 1)).astype(np.int64), -1)
        cuts = np.flatnonzero(np.diff(anchor)) + 1
        first, last = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(anchor)])) - 1
        own = (anchor[first] >= 0) & (first + low >= at) & (first + low < at + _SLICE)
        first, last = first[own], last[own]
        found.append((first + low, last - first, gram[anchor[first]].view(np.int64)))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 3


def repeated_strings(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the strings at ``starts`` (ascending) equal one that starts before, by bucket-pointer refinement.

    A pointer is the place where a bucket begins in the order of all strings.
    Buckets of one string are final and aren't sorted again.
    """
    if not len(starts):
        return np.zeros(0, bool)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    key = np.ndarray(len(data), np.uint64, padded, strides=(1,)).copy()  # the eight bytes from each position
    pointer, places = np.zeros(len(data), np.uint64), np.arange(len(data))
    for offset in (0, 8, 16, 32, LENGTH - 64):
        if offset:
            key = pointer[places] << np.uint64(32) | pointer[np.minimum(places + offset, len(data) - 1)]
        order = np.argsort(key, kind="stable")
        key, places = key[order], places[order]
        index = np.arange(len(key))
        new = np.concatenate(([True], key[1:] != key[:-1]))
        part = np.maximum.accumulate(np.where(new, index, 0))
        old = pointer[places]
        whole = np.maximum.accumulate(np.where(np.concatenate(([True], old[1:] != old[:-1])), index, 0))
        pointer[places] = old + (part - whole).astype(np.uint64)
        several = ~new
        several[:-1] |= ~new[1:]
        places = places[several]
        if offset == 32:  # all pointers tell 64 bytes apart; only the asked strings go on
            places = np.intersect1d(places, starts, assume_unique=True)
    again = np.zeros(len(data), bool)
    again[places[1:][pointer[places[1:]] == pointer[places[:-1]]]] = True
    return again[starts]


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts, and the start and size of each."""
    bodies = [(t or "").encode() for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, bodies), np.int64, len(bodies))
    return np.frombuffer(b"".join(bodies), np.uint8), np.cumsum(sizes) - sizes, sizes


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, starts, sizes = _joined(batch.column(2))
        edges = np.zeros(len(data) + 1, np.int8)
        fits = sizes >= LENGTH
        np.add.at(edges, starts[fits], 1)
        np.add.at(edges, (starts + sizes)[fits] - LENGTH + 1, -1)
        first, more, anchor = anchored_runs(data, np.cumsum(edges, dtype=np.int8) > 0)
        doc = np.searchsorted(starts + sizes, first, side="right")
        ids = [batch.column(i).take(pa.array(doc)) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([*ids, pa.array((first - starts[doc]) << 7 | more), pa.array(anchor)], ["doc_id", "digest", "place", "anchor"])


def _first_of_each(pieces: pa.Array) -> np.ndarray:
    """Which values have no equal one before them."""
    codes = pieces.dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed runs; none for a run that equals an earlier one of those at hand."""
    for batch in slices(batches):
        docs, texts, runs = batch.column(0), batch.column(1), batch.column(2)
        order = pc.sort_indices(pa.table(docs.flatten(), ["doc_id", "digest"]), [("doc_id", "ascending"), ("digest", "ascending")], null_placement="at_start")
        held: list[tuple] = []
        for doc in order.to_pylist():
            body = texts[doc].as_py().encode()
            place, anchor, split = (column.to_numpy(zero_copy_only=False) for column in runs[doc].values.flatten())
            more = place & 127
            count = np.where(split, more + 1, 1)  # strings of a common anchor go one by one
            start, more = ragged(place >> 7, count), np.repeat(np.where(split, 0, more), count)
            anchor, split = np.repeat(anchor, count), np.repeat(split, count)
            by_start = np.argsort(start)
            for at in range(0, len(start), _ROWS):
                part = by_start[at : at + _ROWS]
                held.append((np.full(len(part), doc), start[part] << 7 | more[part], anchor[part], split[part],
                             [body[a : a + n] for a, n in zip(start[part].tolist(), (more[part] + LENGTH).tolist())]))
                if sum(len(h[0]) for h in held) >= _ROWS:
                    yield _members(docs, held)
                    held = []
        if held:
            yield _members(docs, held)


def _members(docs: pa.Array, held: list[tuple]) -> pa.RecordBatch:
    doc, place, anchor, split = (np.concatenate(column) for column in list(zip(*held))[:4])
    pieces = pa.array([piece for h in held for piece in h[4]], pa.binary())
    kept = pc.if_else(pa.array(_first_of_each(pieces)), pieces, pa.scalar(None, pa.binary()))
    return pa.RecordBatch.from_arrays([docs.take(pa.array(doc)), pa.array(place), pa.array(anchor, mask=split), kept], ["doc", "place", "anchor", "piece"])


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column in tables of about ``_ROWS``, none of which ends within a value."""
    held, rows, wanted = [], 0, _ROWS
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= wanted:
            table = pa.Table.from_batches(held).combine_chunks()
            owner = table.column(0).to_numpy()
            cut = int(np.searchsorted(owner, owner[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), rows - cut
            wanted = max(_ROWS, 2 * rows)
    if rows:
        yield pa.Table.from_batches(held)
    pa.default_memory_pool().release_unused()


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that equal an earlier one of their bucket; rows come by bucket, document and place."""
    for table in _whole_buckets(batches):
        owner, place = table.column("owner").to_numpy(), table.column("place").to_numpy()
        pieces = table.column("piece").combine_chunks()
        first = _first_of_each(pieces)
        runs = np.flatnonzero(first)
        same = np.diff(owner[runs]) == 0
        runs = runs[np.append(same, False) | np.append(False, same)]  # different runs in one bucket
        count = (place[runs] & 127) + 1
        sizes = count + LENGTH - 1
        data = np.frombuffer(b"".join(pieces.take(pa.array(runs)).to_pylist()), np.uint8)
        again = repeated_strings(data, ragged(np.cumsum(sizes) - sizes, count))
        row, start = np.repeat(runs, count)[again], ragged(place[runs] >> 7, count)[again]
        begins = np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(start) != 1))[: len(row)])
        more = np.diff(np.append(begins, len(row))) - 1
        rows = np.concatenate((np.flatnonzero(~first), row[begins]))
        places = np.concatenate((place[~first], start[begins] << 7 | more))
        yield pa.RecordBatch.from_arrays([table.column("doc").combine_chunks().take(pa.array(rows)), pa.array(places)], ["doc", "place"])


def _covered(size: int, places: np.ndarray) -> np.ndarray:
    """Which bytes of a document the repeated strings cover."""
    if (places == _WHOLE).any():
        return np.ones(size, bool)
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, places >> 7, 1)
    np.add.at(edges, (places >> 7) + (places & 127) + LENGTH, -1)
    return np.cumsum(edges[:-1]) > 0


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        kept, removed, spans = [], [], []
        for text, places in zip(batch.column(1).to_pylist(), batch.column(2)):
            body = (text or "").encode()
            gone = _covered(len(body), places.values.to_numpy()) if places.is_valid else np.zeros(len(body), bool)
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
            kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes() if removed[-1] else body)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).field("doc_id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_removed", "n_spans", "kept"],
        )


def _later_copies(texts: DataFrame) -> DataFrame:
    """``doc`` of every text of ``LENGTH`` bytes or more that equals the text of an earlier document."""
    rows = staged(texts.where(F.octet_length("text") >= LENGTH).select("doc", F.unhex(F.sha2("text", 256)).alias("copy")), "text-digests")
    groups = staged(rows.groupBy("copy").agg(F.min("doc").alias("first"), F.count("*").alias("n")).where("n > 1"), "copied-texts")
    copies = staged(join_groups(rows, groups, "copy", "n").where("doc != first").select("doc").distinct(), "later-copies")
    discard(rows)
    discard(groups)
    return copies


def remove_repeats(docs: DataFrame, common: int = 20_000) -> DataFrame:
    """Each text without the bytes of any ``LENGTH``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_removed`` (bytes), ``n_spans`` (removed stretches) and
    ``kept`` (the remaining bytes, which may cut a character), one row for each of
    ``docs``. Null texts count as empty; shorter texts than ``LENGTH`` stay whole.
    Different texts under one doc_id are documents of their own, in the order of a
    hash; rows that repeat doc_id and text count once and get the same result.
    Rows without a doc_id come before all others. An empty table gives an empty result.

    A text that equals an earlier one (by SHA-256) goes as a whole. All its strings start
    earlier, so nothing is looked up in it, and copies cost no more than their own size.
    Anchors that occur once, the bulk, are gone after one aggregate. Of equal runs, each
    task sends on one. The strings of an anchor with over ``common`` runs are dealt
    out by their own hash, so no task gets all that stands around a common phrase.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct("doc_id", F.xxhash64(text).alias("digest")).alias("doc"), text.alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    doc_type = f"doc struct<doc_id:{id_type},digest:bigint>"

    copies = _later_copies(texts)
    runs = staged(texts.join(copies, "doc", "left_anti").select("doc.*", "text").mapInArrow(_runs, f"doc_id {id_type}, digest long, place long, anchor long"), "runs")
    shared = staged(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").withColumn("split", F.col("n") > common), "shared-anchors")
    members = join_groups(runs, shared, "anchor", "n").groupBy(F.struct("doc_id", "digest").alias("doc"))
    listed = staged(members.agg(F.collect_set(F.struct("place", "anchor", "split")).alias("runs")), "shared-runs")
    discard(runs)
    discard(shared)

    once = texts.join(listed, "doc").dropDuplicates(["doc"]).select("doc", "text", "runs")
    pieces = staged(once.mapInArrow(_cut_out, f"{doc_type}, place long, anchor long, piece binary"), "run-bytes")
    discard(listed)
    met = pieces.where("piece is not null").select(F.coalesce("anchor", F.xxhash64("piece")).alias("owner"), "doc", "place", "piece")
    later = met.repartition("owner").sortWithinPartitions("owner", "doc", "place").mapInArrow(_repeats, f"{doc_type}, place long")
    places = pieces.where("piece is null").select("doc", "place").union(later)
    found = places.groupBy("doc").agg(F.collect_list("place").alias("places"))
    gone = staged(found.union(copies.select("doc", F.array(F.lit(_WHOLE).cast("long")))), "repeated-places")
    discard(pieces)
    discard(copies)
    return texts.join(gone, "doc", "left").mapInArrow(_without, f"doc_id {id_type}, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every row of ``documents`` without repeated strings of 100 bytes."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
