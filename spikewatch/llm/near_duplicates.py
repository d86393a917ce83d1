"""Near-duplicate documents: b-bit MinHash candidates, confirmed on whole shingle sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.components import components, stored
from spikewatch.llm.wordhash import Words, mix, window_hashes, word_slices

BANDS = 32
BAND_ROWS = 8              # at most; see band_rows
MISSED = 1e-4
HASHES = BANDS * BAND_ROWS
BUCKET_ROWS = 4096         # larger buckets are tied together without comparing signatures
BLOCK_ROWS = 256           # documents, and shingles, of a family that are compared at once
BLOCK_SHINGLES = 1 << 20
PIVOTS = 16

_draws = np.random.default_rng(99)
_FACTORS = _draws.integers(0, 1 << 31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _draws.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_ODD_BITS = np.uint64(0x5555555555555555)


def band_rows(percent: int) -> int:
    """The most rows of a band with which at most ``MISSED`` of the pairs at ``percent`` share no band."""
    shared = 1 - MISSED ** (1 / BANDS)  # how likely a pair must share each band
    rows = int(math.log(shared) / math.log(percent / 100)) if percent < 100 else BAND_ROWS
    return min(max(rows, 1), BAND_ROWS)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Each row's distinct ``width``-word shingles as sorted hashes, A-Z taken as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes = words.hashes(fold_case=True)
    shingles = window_hashes(hashes, width)
    first = words.first.tolist()
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            yield np.unique(shingles[a:b - width + 1])
        else:
            yield window_hashes(hashes[a:b], b - a) if b > a else hashes[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the ``HASHES`` hash functions over a set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(out, (values[None, at:at + 1024] * _FACTORS + _TERMS).min(axis=1), out=out)
    return out


def packed_bits(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum, 32 minima to a 64-bit number."""
    places = np.arange(32, dtype=np.uint64) * np.uint64(2)
    return ((low.reshape(-1, 32).astype(np.uint64) & np.uint64(3)) << places).sum(axis=1, dtype=np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures.

    Two-bit values of different minima agree by chance one time in four, which
    is taken out of the share that agrees.
    """
    differ = a ^ b
    differ = (differ | (differ >> np.uint64(1))) & _ODD_BITS
    agree = 1 - np.bitwise_count(differ).sum(axis=-1, dtype=np.int64) / HASHES
    return (agree - 0.25) / 0.75


def sketches(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """(id, n, set_a, set_b, bits, bands) for (id, text): the set's size and digest, its signature and band keys.

    A band's key is made of ``rows`` minima.
    """
    schema = "id long, n long, set_a long, set_b long, bits binary, bands array<long>"
    band_numbers = np.arange(BANDS, dtype=np.uint64)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1)):
                n, digests, bits, bands = [], [], [], []
                for found in shingle_sets(words, width):
                    n.append(len(found))
                    digests.append((found.sum(dtype=np.uint64), mix(found + np.uint64(1)).sum(dtype=np.uint64)))
                    low = minima(found)
                    bits.append(packed_bits(low).tobytes())
                    keys = band_numbers
                    for part in low.reshape(BANDS, BAND_ROWS)[:, :rows].T.astype(np.uint64):
                        keys = mix(keys * np.uint64(31) + part)
                    bands.append(keys.astype(np.int64) if len(found) else keys[:0].astype(np.int64))
                digests = np.array(digests, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
                ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(n)), pa.array(n, pa.int64()),
                     pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()), pa.array(bits, pa.binary()),
                     pa.ListArray.from_arrays(ends, np.concatenate(bands))],
                    names=["id", "n", "set_a", "set_b", "bits", "bands"])

    return docs.mapInArrow(sketch, schema)


def _runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches, cut so that rows with equal keys are never apart."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
        cut = int(change[-1]) + 1 if len(change) else 0
        if held:
            last = held[-1]
            same = all(last.column(last.schema.get_field_index(k))[-1].as_py() == c[0] for k, c in zip(keys, columns))
            if not same:
                yield pa.Table.from_batches(held)
                held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(component: np.ndarray, asks: np.ndarray,
                   linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links between rows, at least one of which ``asks``, that join ``component`` just as all such links would.

    ``linked(i, others)`` says which of ``others`` are linked with i. Rows that are already joined
    are not compared, so a large group of like rows is joined in a few steps.
    """
    component, rows = component.copy(), np.arange(len(component))
    for i in np.flatnonzero(asks).tolist():
        others = rows[(component != component[i]) & ((rows > i) | ~asks)]
        if not len(others):
            continue
        for j in others[linked(i, others)].tolist():
            if component[j] != component[i]:
                yield i, j
                component[component == component[j]] = component[i]


def _groups(table: pa.Table, keys: list[str]) -> Iterator[pa.Table]:
    columns = [table.column(k).to_numpy() for k in keys]
    change = np.any([np.diff(c) != 0 for c in columns], axis=0)
    bounds = [0, *(np.flatnonzero(change) + 1).tolist(), table.num_rows]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1:
            yield table.slice(a, b - a)


def _signatures(group: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(group.column("bits").to_pylist()), dtype=np.uint64).reshape(group.num_rows, -1)


def _links(ids: np.ndarray, pairs: Iterable[tuple[int, int]]) -> pa.RecordBatch:
    found = np.array(list(pairs), dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])


def alike(buckets: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all members of a bucket whose estimated similarity is ``least`` or more."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, ["bucket"]):
            for group in _groups(table, ["bucket"]):
                ids, bits = group.column("id").to_numpy(), _signatures(group)
                yield _links(ids, spanning_links(np.arange(len(ids)), np.ones(len(ids), dtype=bool),
                                                 lambda i, others: similarity(bits[i], bits[others]) >= least))

    placed = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return placed.mapInArrow(compare, "a long, b long").distinct()


def families(ones: DataFrame, least: float) -> DataFrame:
    """(id, component) for (id, bits, bands): documents that may be near duplicates share a component.

    Members of one bucket are tied where their signatures look alike. A bucket of more than
    ``BUCKET_ROWS`` is tied together as it stands: that loses no pair and moves no signatures.
    """
    spread = ones.select("id", F.explode("bands").alias("bucket"))
    sizes = spread.groupBy("bucket").agg(F.count("id").alias("rows"), F.min("id").alias("first")).where("rows > 1")
    shared = spread.join(sizes, "bucket")
    compared = shared.where(F.col("rows") <= BUCKET_ROWS).select("id", "bucket").join(ones.select("id", "bits"), "id")
    tied = shared.where(F.col("rows") > BUCKET_ROWS).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return components(stored(alike(compared, least).unionByName(tied), "near-alike"))


def confirmed(members: DataFrame, width: int, percent: int, least: float) -> DataFrame:
    """Links (a, b) with 100 * intersection >= percent * union of whole sets, as many as join the components.

    ``members`` (family, block_a, block_b, id, component, asks, bits, text) meet where the first three are equal.
    """
    keys = ["family", "block_a", "block_b"]

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, keys):
            for group in _groups(table, keys):
                bits, texts = _signatures(group), group.column("text").combine_chunks()
                sets = [s for words in word_slices(texts) for s in shingle_sets(words, width)]
                sizes = np.array([len(s) for s in sets])
                distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
                coded = np.split(codes, np.cumsum(sizes)[:-1])
                mine = np.zeros(len(distinct), dtype=bool)

                def linked(i: int, others: np.ndarray) -> np.ndarray:
                    near = similarity(bits[i], bits[others]) >= least
                    mine[coded[i]] = True
                    shared = np.array([np.count_nonzero(mine[coded[j]]) for j in others[near]], dtype=np.int64)
                    mine[coded[i]] = False
                    near[near] = 100 * shared >= percent * (sizes[i] + sizes[others[near]] - shared)
                    return near

                yield _links(group.column("id").to_numpy(), spanning_links(
                    group.column("component").to_numpy(), group.column("asks").to_numpy(), linked))

    columns = [*keys, "id", "component", "asks", "bits", "text"]
    placed = members.select(columns).repartition(*keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(confirm, "a long, b long")


def _block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks)


def _every(blocks: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), blocks - 1)


def family_links(members: DataFrame, texts: DataFrame, width: int, percent: int, least: float) -> DataFrame:
    """Confirmed links (a, b) that join all ``members`` (id, family, n, bits) of a family that any links join.

    Large families are split into blocks of bounded size. A few members, the pivots, are in every
    block, so that the parts of a family which its blocks find come together. Members that are then still
    apart from their family's largest part are compared with the whole family.
    """
    sizes = members.groupBy("family").agg(F.count("id").alias("rows"), F.sum("n").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("shingles") / BLOCK_SHINGLES))
    # A merge join at every size: the texts are never broadcast, however few families there are.
    members = stored(members.join(sizes.withColumn("blocks", blocks), "family").join(texts.hint("merge"), "id"),
                     "near-members")
    pivot = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit("pivot")), "rows") < PIVOTS)
    own = F.when(pivot, _every(F.col("blocks"))).otherwise(F.array(_block(F.col("blocks"))))
    first = members.select("*", F.explode(own).alias("block_a"), F.lit(0).cast("long").alias("block_b"),
                           F.col("id").alias("component"), F.lit(True).alias("asks"))
    links = stored(confirmed(first, width, percent, least), "near-links")
    split = members.where("blocks > 1")
    if split.isEmpty():
        return links

    parts = (split.select("id", "family", "n").join(components(links), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    largest = (parts.groupBy("family", "component").count()
               .groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    parts = stored(parts.join(largest, "family").withColumn("apart", F.col("component") != F.col("largest"))
                   .drop("largest"), "near-parts")
    counts = parts.groupBy("family").agg(
        F.ceil(F.sum("n") / (4 * BLOCK_SHINGLES)).alias("all_blocks"),
        F.ceil(F.sum(F.when(F.col("apart"), F.col("n"))) / (4 * BLOCK_SHINGLES)).alias("apart_blocks"))
    apart = parts.join(counts.where("apart_blocks > 0"), "family").join(split.select("id", "bits", "text"), "id")
    everyone = apart.select("*", _block(F.col("all_blocks")).alias("block_a"),
                            F.explode(_every(F.col("apart_blocks"))).alias("block_b"), F.lit(False).alias("asks"))
    asking = apart.where("apart").select("*", F.explode(_every(F.col("all_blocks"))).alias("block_a"),
                                         _block(F.col("apart_blocks")).alias("block_b"), F.lit(True).alias("asks"))
    return stored(links.unionByName(confirmed(everyone.unionByName(asking), width, percent, least)), "near-all-links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when ``percent`` or more of the ``width``-word
    shingles that either has are in both. A component holds all that links
    reach; it is named by its smallest key, whose document is kept.

    Documents with equal sets stand for one. The others meet in the buckets of
    their signature bands; of the pairs at the limit, all but ten in 100,000 at most
    share one, for limits from 25 percent up. Members that look alike by their packed bits form families, and
    the members of a family are compared by their whole sets. Both steps give
    as many links as join a group, not all of its pairs, and large families
    are compared in blocks.

    Keys must be whole numbers and not null; rows that share a key must have
    one text. Null texts and texts without words have no shingles and are
    linked with nothing. An empty table gives an empty table. Other columns are
    not used.
    """
    own = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").cast("string").alias("text"))
    known = stored(sketches(own, width, band_rows(percent)), "near-sketches")
    sets = ["n", "set_a", "set_b"]
    classes = stored(known.where("n > 0").groupBy(*sets).agg(F.min("id").alias("class")), "near-classes")
    ones = known.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    limit = percent / 100
    agree = 0.25 + 0.75 * limit
    least = limit - 5 * math.sqrt(agree * (1 - agree) / HASHES) / 0.75
    family = stored(families(ones, least), "near-families").withColumnRenamed("component", "family")
    links = family_links(family.join(ones.select("id", "n", "bits"), "id"), own, width, percent, least)
    placed = known.join(classes, sets, "left").select("id", "n", F.coalesce("class", "id").alias("class"))
    component = F.coalesce("component", "class")
    return (placed.join(components(links).withColumnRenamed("id", "class"), "class", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                         percent: int = 80) -> DataFrame:
    """One document of each component of :func:`near_duplicates`, with its columns unchanged.

    It is the one that has the smallest key; null keys come last. Where keys are null or shared, the rows are
    numbered in that order and stored, so that each is a document of its own.
    """
    columns, row, own = [F.col(f"`{c}`") for c in docs.columns], key, F.col(f"`{key}`")
    if not docs.groupBy(own.alias("key")).count().where("count > 1 or key is null").isEmpty():
        row = "near_row"
        ordered = docs.orderBy(own.asc_nulls_last(), F.xxhash64(F.col(f"`{text}`")))
        docs = stored(ordered.withColumn(row, F.monotonically_increasing_id()), "near-numbered")
    kept = near_duplicates(docs, row, text, width, percent).where("kept").select(row)
    return docs.join(kept, row, "left_semi").select(columns)
