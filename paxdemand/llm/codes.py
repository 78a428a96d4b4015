"""Compress vectors to short codes: a codebook for each part of a vector, in integer arithmetic.

The codebooks come from k-means with adaptive bounds. Each part of each vector
remembers its ``near`` closest entries in order, a lower bound on the distance to
each of them and one bound on the distance to all others. When entries move, the
bounds move with them; only parts whose bounds no longer settle the question are
measured again, in integers, against as few entries as needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paxdemand.llm.shared import discard, staged

#: Integer components stay within this size, so that sums of squares fit into 64 bits.
LARGEST = 1 << 24

STATE = "points binary, near binary, low binary, high binary, code binary, error long, tally array<long>"


@dataclass
class Codebooks:
    """``entries`` by part, entry and position, as integers; ``moved`` has how far each went in the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components in order, as comma-separated decimals."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def quantised(vectors: list[np.ndarray], width: int, scale: int) -> np.ndarray:
    """Components as ``floor(scale * x)``; shorter vectors end in zeros."""
    points = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(points, vectors):
        row[: len(vector)] = np.clip(np.floor(vector.astype(np.float64) * scale), -LARGEST, LARGEST)
    return points


def _up(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _down(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


@dataclass
class Bounds:
    """State of many parts: ``near`` entries closest first, ``low`` bounds, ``high`` bound of the first entry.

    ``low[:, i]`` is at most the distance to ``near[:, i + 1]`` and to everything
    after it; the last column covers the entries outside ``near``.
    """

    near: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def measured(cls, points: np.ndarray, part: np.ndarray, books: Codebooks, b: int) -> Bounds:
        """Bounds from the distances to all entries; ties go to the lower index."""
        square = np.stack([((points - books.entries[part, j]) ** 2).sum(axis=1) for j in range(books.entries.shape[1])], axis=1)
        order = np.argsort(square, axis=1, kind="stable")
        distance = np.sqrt(np.take_along_axis(square, order, axis=1).astype(np.float64))
        beyond = np.full((len(points), 1), np.inf)
        low = np.hstack([distance, beyond])[:, 1 : b + 1]
        return cls(order[:, :b].astype(np.uint8), _down(low), _up(distance[:, 0]))

    def follow(self, points: np.ndarray, part: np.ndarray, books: Codebooks) -> np.ndarray:
        """Move the bounds with the entries and measure what they leave open.

        Returns how many further entries each part had to look at.
        """
        b = self.near.shape[1]
        self.high = _up(self.high.astype(np.float64) + books.moved[part, self.near[:, 0]])
        step = np.hstack([books.moved[part[:, None], self.near[:, 1:]], books.moved.max(axis=1)[part, None]])
        low = _down(self.low.astype(np.float64) - step)
        self.low = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]
        open_entries = (self.low <= self.high[:, None]).sum(axis=1)
        for n in range(1, b):
            at = np.flatnonzero(open_entries == n)
            if not len(at):
                continue
            among = self.near[at, : n + 1]
            square = ((points[at, None, :] - books.entries[part[at, None], among]) ** 2).sum(axis=2)
            order = np.lexsort((among, square), axis=1)
            distance = np.sqrt(np.take_along_axis(square, order, axis=1).astype(np.float64))
            self.near[at, : n + 1] = np.take_along_axis(among, order, axis=1)
            self.high[at] = _up(distance[:, 0])
            self.low[at, :n] = np.minimum(_down(distance[:, 1:]), self.low[at, n, None])
        at = np.flatnonzero(open_entries == b)
        if len(at):
            anew = Bounds.measured(points[at], part[at], books, b)
            self.near[at], self.low[at], self.high[at] = anew.near, anew.low, anew.high
        return open_entries

    def shrink(self, b: int) -> None:
        """Remember fewer entries; the last bound then covers the dropped ones too, as bounds are in order."""
        self.near, self.low = self.near[:, :b], self.low[:, :b]


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a table."""
    data = np.ascontiguousarray(rows)
    ends = np.arange(len(data) + 1, dtype=np.int32) * (data.nbytes // max(1, len(data)))
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _table(column: pa.Array, kind: str, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(shape).copy()


def _assign(table: DataFrame, books: Codebooks, b: int, last: bool, first: tuple[int, int] | None) -> DataFrame:
    """One pass: every part's closest entry, and in an extra row of each task the sums for the next entries.

    ``first`` has the vectors' width and scale when ``table`` has no bounds yet.
    The last pass gives codes and errors instead of bounds.
    """
    parts, k, w = books.entries.shape
    row_type = table.schema["row"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = np.zeros((parts * k, w + 1), np.int64)
        looked, rows = np.zeros(k + 1, np.int64), None
        for batch in batches:
            n, rows = len(batch), batch.column(0).type
            if not n:
                continue
            part = np.tile(np.arange(parts), n)
            if first:
                points = quantised([v.values.to_numpy(zero_copy_only=False) for v in batch.column(1)], *first).reshape(n * parts, w)
                state = Bounds.measured(points, part, books, b)
            else:
                points = _table(batch.column(1), "<i4", (n * parts, w)).astype(np.int64)
                state = Bounds(
                    _table(batch.column(2), "u1", (n * parts, -1)), _table(batch.column(3), "<f4", (n * parts, -1)), _table(batch.column(4), "<f4", (-1,))
                )
                state.shrink(b)
                looked += np.bincount(state.follow(points, part, books), minlength=k + 1)
            slot = part * k + state.near[:, 0]
            order = np.argsort(slot, kind="stable")
            used, starts = np.unique(slot[order], return_index=True)
            tally[used, :w] += np.add.reduceat(points[order], starts, axis=0)
            tally[used, w] += np.bincount(slot, minlength=parts * k)[used]
            found = [batch.column(0)]
            if last:
                error = ((points - books.entries[part, state.near[:, 0]]) ** 2).sum(axis=1).reshape(n, parts).sum(axis=1)
                found += [pa.nulls(n, pa.binary())] * 4 + [_binary(state.near[:, 0].reshape(n, parts)), pa.array(error)]
            else:
                found += [_binary(x.reshape(n, -1)) for x in (points.astype("<i4"), state.near, state.low, state.high)]
                found += [pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64())]
            yield pa.RecordBatch.from_arrays([*found, pa.nulls(n, pa.list_(pa.int64()))], names)
        if rows is not None and not last:
            sums = pa.array([np.concatenate([tally.ravel(), looked])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.nulls(1, rows), *[pa.nulls(1, pa.binary())] * 5, pa.nulls(1, pa.int64()), sums], names)

    names = ["row", *(c.split()[0] for c in STATE.split(", "))]
    return table.mapInArrow(run, f"row {row_type}, {STATE}")


def _next_books(state: DataFrame, books: Codebooks, b: int) -> tuple[Codebooks, int]:
    """Entries move to the floor of their parts' mean; ``b`` falls to what 99 in 100 parts had to look at."""
    parts, k, w = books.entries.shape
    sums = state.where("tally is not null").select(F.posexplode("tally").alias("at", "n")).groupBy("at").agg(F.sum("n"))
    flat = np.zeros(parts * k * (w + 1) + k + 1, np.int64)
    for at, n in sums.collect():  # as many rows as the codebooks have numbers
        flat[at] = n
    tally, looked = flat[: -k - 1].reshape(parts, k, w + 1), flat[-k - 1 :]
    count = tally[:, :, w:]
    entries = np.where(count > 0, tally[:, :, :w] // np.maximum(1, count), books.entries)
    moved = np.sqrt(((entries - books.entries) ** 2).sum(axis=2).astype(np.float64)) * (1 + 1e-12)
    if looked.sum():
        enough = int(np.searchsorted(np.cumsum(looked), 0.99 * looked.sum())) + 1
        b = min(b, max(enough, k // 8, 1))
    return Codebooks(entries, moved), b


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """Code each vector by the closest codebook entry of each of its parts.

    ``vectors`` has ``id_column`` and ``embedding``. Components count as
    ``floor(scale * x)``, at most ``LARGEST`` in size. A vector is cut into equal
    parts; where lengths differ or can't be cut evenly, shorter vectors count as
    continued by zeros. Codebooks start with the vectors of the smallest ids (ties
    by vector, null ids last) and move ``rounds`` times. Distances are squared
    Euclidean, ties go to the lower entry.

    Returns the codes and the codebooks. The codes have ``row``, a struct of all
    columns but ``embedding``, ``code`` (a byte for each part) and ``error``, the
    squared distance to the chosen entries. Rows whose vector is null or holds a
    null or non-finite component are left out; repeated rows stay. Without
    vectors there are no codes and no entries.

    Each round reads and writes the table once. Sums come as one row from each
    task; only codebooks pass through the driver.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rest = [F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]
    kept = vectors.where(F.col("embedding").isNotNull() & finite).select(F.struct(*rest).alias("row"), "embedding")
    longest = kept.agg(F.max(F.size("embedding"))).first()[0]
    width = -(-max(longest or 0, 1) // parts) * parts
    start = kept.orderBy(F.col("row")[id_column].asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    points = quantised([np.array(r[0]) for r in start], width, scale).reshape(len(start), parts, width // parts)
    books = Codebooks(points.transpose(1, 0, 2), np.zeros((parts, len(start))))
    if not start:
        empty = kept.select("row", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty, books
    b = max(1, min(len(start), entries // 4))
    table, first = kept, (width, scale)
    for _ in range(rounds):
        state = staged(_assign(table, books, b, False, first), "vector-bounds")
        if not first:
            discard(before)
        books, b = _next_books(state, books, b)
        before, table, first = state, state.where("tally is null"), None
    codes = staged(_assign(table, books, b, True, first).select("row", "code", "error"), "vector-codes")
    if not first:
        discard(before)
    return codes, books


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all rows of ``embeddings``, with each label's summed error; nulls are one label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    found, books = compress_vectors(vectors)
    codes = found.select("row.vec_id", "row.label", "code", "error")
    most = F.lit(2**63 - 1).cast("decimal(38,0)")
    total = F.least(F.sum(F.col("error").cast("decimal(19,0)")).cast("decimal(38,0)"), most).cast("long")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(total.alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
