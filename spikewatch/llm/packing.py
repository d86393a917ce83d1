"""Packing token sequences into windows of equal length, by differencing."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spikewatch.llm.tokens import WordwiseEncoder

WINDOW = 2048
LONGEST_PART = 512
WINDOWS_AT_ONCE = 128
END_ID = 1


def difference(lengths: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, so that the windows' sums are nearly equal.

    Karmarkar and Karp's differencing for many ways. A partial partition holds
    one sum for each window. The two partitions whose sums differ most are
    merged, the largest sums of one with the smallest of the other, until a
    single partition is left.
    """
    n = len(lengths)
    if windows == 1 or n == 0:
        return np.zeros(n, dtype=np.int64)
    left, right = [], []  # what was put together in node n, n + 1, ...
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums = np.zeros(windows, dtype=np.int64)
        nodes = np.full(windows, -1, dtype=np.int64)
        sums[-1], nodes[-1] = length, i
        heap.append((-length, i, sums, nodes))
    heapq.heapify(heap)
    made, merged = n, n
    while len(heap) > 1:
        _, _, sums_a, nodes_a = heapq.heappop(heap)
        _, _, sums_b, nodes_b = heapq.heappop(heap)
        sums, other = sums_a + sums_b[::-1], nodes_b[::-1]
        nodes = np.maximum(nodes_a, other)
        both = np.flatnonzero((nodes_a >= 0) & (other >= 0))
        if len(both):
            left.append(nodes_a[both])
            right.append(other[both])
            nodes[both] = np.arange(made, made + len(both))
            made += len(both)
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        merged += 1
        heapq.heappush(heap, (-int(sums[-1]), merged, sums, nodes[order]))
    window = np.full(made, -1, dtype=np.int64)
    roots = heap[0][3]
    window[roots[roots >= 0]] = np.flatnonzero(roots >= 0)
    upto = made
    for a, b in zip(reversed(left), reversed(right)):
        window[a] = window[b] = window[upto - len(a):upto]
        upto -= len(a)
    return window[:n]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item; as few near-equal windows as hold them all within ``capacity``."""
    windows = max(1, math.ceil(int(lengths.sum()) / capacity))
    while True:
        window = difference(lengths, windows)
        if np.bincount(window, weights=lengths, minlength=1).max() <= capacity:
            return window
        windows += 1


def cut_points(tokens: int, window: int = WINDOW, longest_part: int = LONGEST_PART) -> np.ndarray:
    """Where the parts of a document start: whole windows, then near-equal parts of what is left."""
    whole, rest = divmod(tokens, window)
    parts = math.ceil(rest / longest_part)
    return np.concatenate([np.arange(whole) * window,
                           whole * window + (np.arange(parts) * rest) // max(parts, 1)]).astype(np.int64)


def token_parts(docs: DataFrame, tokenizer_folder: str, key: str = "doc_id", text: str = "text",
                end_id: int = END_ID) -> DataFrame:
    """Every document's token ids in parts: ``key``, ``start``, ``length``, ``ids``, ``doc_tokens``.

    ``ids`` holds little-endian unsigned 32-bit ids. ``end_id`` follows each
    document's own ids, so null and empty texts give one part of one id. The
    folder must be readable on every executor. An empty table gives an empty
    table; columns other than key and text are left out.
    """
    source = docs.select(docs[f"`{key}`"].alias("key"), docs[f"`{text}`"].cast("string").alias("text"))
    schema = T.StructType([T.StructField(key, source.schema["key"].dataType), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
                           T.StructField("doc_tokens", T.LongType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = None
        for batch in batches:
            coder = coder or WordwiseEncoder(tokenizer_folder)
            for row, ids, offsets in coder.encode(batch.column(1)):
                rows, starts, lengths, held, totals = [], [], [], [], []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    total = b - a + 1
                    at = cut_points(total).tolist()
                    for s, e in zip(at, [*at[1:], total]):
                        rows.append(row + i)
                        starts.append(s)
                        lengths.append(e - s)
                        held.append(own[4 * s:4 * e])
                        totals.append(total)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(held, pa.binary()), pa.array(totals, pa.int64())],
                    names=schema.names)

    return source.mapInArrow(encode, schema)


def pack(parts: DataFrame, window: int = WINDOW, windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to parts that have a ``length`` of 1 to ``window``.

    Each task packs the rows that it holds, about ``windows_at_once`` windows
    at a time, so no rows move and memory is bounded. Full parts are windows
    of their own. Sequence ids are unique; a sequence's offsets start at 0 and
    have no gaps. Other columns are passed on.
    """
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    kept = parts.drop("sequence_id", "offset")
    schema = T.StructType([*kept.schema.fields, *added])

    def packed(held: list[pa.RecordBatch], first: int) -> tuple[pa.Table, int]:
        table = pa.Table.from_batches(held)
        lengths = table.column("length").to_numpy()
        sequence = np.empty(len(lengths), dtype=np.int64)
        full = lengths == window
        sequence[full] = first + np.arange(full.sum())
        first += int(full.sum())
        if not full.all():
            sequence[~full] = first + fill_windows(lengths[~full], window)
        order = np.argsort(sequence, kind="stable")
        upto = np.cumsum(lengths[order])
        begins = np.flatnonzero(np.diff(sequence[order], prepend=-1))
        before = np.repeat((upto - lengths[order])[begins], np.diff(np.append(begins, len(order))))
        offset = np.empty_like(sequence)
        offset[order] = upto - lengths[order] - before
        return (table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)),
                int(sequence.max()) + 1)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held, loose = [], 0
        for batch in batches:
            at = 0
            lengths = batch.column(batch.schema.get_field_index("length")).to_numpy()
            sums = np.cumsum(np.where(lengths == window, 0, lengths))
            while at < len(lengths):
                done = int(sums[at - 1]) if at else 0
                upto = int(np.searchsorted(sums, done + windows_at_once * window - loose, "right"))
                upto = max(upto, at + 1)
                held.append(batch.slice(at, upto - at))
                loose += int(sums[upto - 1]) - done
                at = upto
                if at < len(lengths):
                    table, first = packed(held, first)
                    yield from table.to_batches()
                    held, loose = [], 0
        if held:
            table, first = packed(held, first)
            yield from table.to_batches()

    return kept.mapInArrow(assign, schema)
