"""Passages that repeat across a corpus, removed from all but their first place."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.llm.components import stored
from spikewatch.llm.wordhash import Words, window_hashes, word_slices

BYTES_PER_PART = 16 << 20
LEAST_PARTS = 32
SLICE_BYTES = 2 << 20  # each slice sends one row to every part that has any of its windows
SENT_BYTES = 7


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every ``width`` consecutive words of one text, in order; no hash is 0."""
    hashes, owner = window_hashes(words.hashes(), width), words.owner
    whole = owner[:len(hashes)] == owner[width - 1:] if len(hashes) else np.zeros(0, dtype=bool)
    return np.maximum(hashes[whole], np.uint64(1)), owner[:len(hashes)][whole]


def ranks(ids: np.ndarray) -> np.ndarray:
    """The place of each (id, copy) among all of them in order."""
    out = np.empty(len(ids), dtype=np.int32)
    out[np.lexsort([ids[:, 1], ids[:, 0]])] = np.arange(len(ids), dtype=np.int32)
    return out


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def told_apart(docs: DataFrame) -> DataFrame:
    """Add ``copy`` to (id, text): 0 where one row has the id, otherwise a number that no other row has.

    Only rows that share an id are stored for that, as their numbers must be the same whenever they are read.
    """
    shared = docs.groupBy("id").count().where("count > 1").select("id")
    if shared.isEmpty():
        return docs.withColumn("copy", F.lit(0).cast("long"))
    shared = stored(shared, "passages-shared-ids")
    numbered = stored(docs.join(shared, "id", "left_semi").withColumn("copy", F.monotonically_increasing_id()),
                      "passages-numbered")
    return docs.join(shared, "id", "left_anti").withColumn("copy", F.lit(0).cast("long")).unionByName(numbered)


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """(id, copy, repeats, parts): the windows of each document (id, copy, text) that also start earlier.

    Earlier is in a document with a smaller id, or the same id and a smaller copy, or before in the same one. Windows
    are dealt into parts by their hash; ``places`` counts a document's windows in that part. What a run of
    documents holds several times is sent once, so a passage that very many
    documents share reaches its part as one window for each run of documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, math.ceil(size / BYTES_PER_PART))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.stack([batch.column(k).to_numpy() for k in range(2)], axis=1)
            for words in word_slices(batch.column(2), SLICE_BYTES):
                hashes, row = windows(words, width)
                own = ids[words.row:words.row + len(words.first) - 1]
                order = np.lexsort([ranks(own)[row], hashes])  # stable: windows of one document stay in order
                ranked = hashes[order]
                again = np.zeros(len(hashes), dtype=bool)
                again[order[1:]] = ranked[1:] == ranked[:-1]
                part = part_of(hashes, parts)
                order = np.argsort(part, kind="stable")
                sent = np.where(again, np.uint64(0), hashes)[order]
                sent = sent.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
                row = row[order]
                bounds = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
                out = []
                filled = [k for k in range(parts) if bounds[k] < bounds[k + 1]]
                for a, b in [(bounds[k], bounds[k + 1]) for k in filled]:
                    starts = np.flatnonzero(np.diff(row[a:b], prepend=-1))
                    out.append((own[row[a:b][starts]].tobytes(), starts.astype(np.int32).tobytes(), sent[a:b].tobytes()))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(filled, pa.int32()), *[pa.array(column, pa.binary()) for column in zip(*out)]],
                        names=["part", "ids", "starts", "hashes"])

    def judge(group: pa.Table) -> pa.Table:
        held, owners, before = [], [], 0
        for ids, starts, raw in zip(*[group.column(c).to_pylist() for c in ("ids", "starts", "hashes")]):
            n = len(raw) // SENT_BYTES
            hashes = np.zeros((n, 8), dtype=np.uint8)
            hashes[:, :SENT_BYTES] = np.frombuffer(raw, dtype=np.uint8).reshape(n, SENT_BYTES)
            starts = np.frombuffer(starts, dtype=np.int32)
            counts = np.diff(np.append(starts, n))
            owners.append(np.frombuffer(ids, dtype=np.int64).reshape(-1, 2))
            held.append((hashes.view("<u8").ravel(), np.repeat(np.arange(before, before + len(starts), dtype=np.int32), counts),
                         np.arange(n, dtype=np.int32) - np.repeat(starts, counts)))
            before += len(starts)
        hashes, rank, place = (np.concatenate([h[k] for h in held]) for k in range(3))
        owner = np.concatenate(owners)
        place_of = ranks(owner)
        rank, owner = place_of[rank], owner[np.argsort(place_of)]
        again = hashes == 0
        sent = np.flatnonzero(~again)
        order = sent[np.lexsort([place[sent], rank[sent], hashes[sent]])]
        ranked = hashes[order]
        again[order[1:]] = ranked[1:] == ranked[:-1]
        found = np.flatnonzero(again)
        found = found[np.lexsort([place[found], rank[found]])]
        bounds = np.flatnonzero(np.diff(rank[found], prepend=-1))
        ends = np.append(bounds[1:], len(found))
        places = [place[found[a:b]].tobytes() for a, b in zip(bounds.tolist(), ends.tolist())]
        cut = owner[rank[found][bounds]]
        return pa.table([pa.array(cut[:, 0].copy(), pa.int64()), pa.array(cut[:, 1].copy(), pa.int64()),
                         pa.array(np.full(len(places), group.column("part")[0].as_py()), pa.int32()),
                         pa.array(places, pa.binary())], names=["id", "copy", "part", "places"])

    sent = docs.select("id", "copy", "text").mapInArrow(send, "part int, ids binary, starts binary, hashes binary")
    found = sent.groupBy("part").applyInArrow(
        judge, "id long, copy long, part int, places binary")
    return found.groupBy("id", "copy").agg(F.collect_list(F.struct("part", "places")).alias("repeats")).withColumn(
        "parts", F.lit(parts))


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20) -> DataFrame:
    """Remove every word of a passage of ``width`` or more words that also starts earlier.

    Earlier is in a document with a smaller key, or before in the same one. Rows that share a key are
    documents of their own, one of which comes first.
    Returns ``key``, ``text`` (the kept words, joined by one space), ``n_words``
    and ``n_removed`` for every document. Passages are judged on the texts as
    given, not on what is left of them, and compared by hashes of over 60 bits.

    Null and empty texts have no words. Keys must be whole numbers that aren't null. An empty table gives an empty table. Other columns are not used.
    """
    own = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    own = told_apart(own)
    joined = own.join(repeated_windows(own, width), ["id", "copy"], "left").select("id", "text", "repeats", "parts")
    schema = T.StructType([T.StructField(key, T.LongType()), T.StructField(text, T.StringType()),
                           T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, parts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            for words in word_slices(batch.column(1), SLICE_BYTES):
                hashes, row = windows(words, width)
                whole = words.data.tobytes()
                bounds = np.searchsorted(row, np.arange(len(words.first)))
                texts, counts, removed = [], [], []
                for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    gone = np.zeros(b - a + 1, dtype=np.int64)
                    if found := repeats[words.row + i]:
                        part = part_of(hashes[bounds[i]:bounds[i + 1]], parts[words.row + i])
                        order = np.argsort(part, kind="stable")
                        first = np.searchsorted(part[order], [f["part"] for f in found])
                        starts = np.concatenate([order[at + np.frombuffer(f["places"], dtype=np.int32)]
                                                 for at, f in zip(first, found)])
                        np.add.at(gone, starts, 1)
                        np.add.at(gone, starts + width, -1)
                    kept = np.cumsum(gone)[:-1] == 0
                    spans = zip(words.starts[a:b][kept].tolist(), words.ends[a:b][kept].tolist())
                    texts.append(b" ".join([whole[s:e] for s, e in spans]).decode())
                    counts.append(b - a)
                    removed.append(b - a - int(kept.sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(texts)), pa.array(texts, pa.string()),
                     pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return joined.mapInArrow(cut, schema)
