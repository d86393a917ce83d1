"""A Merkle manifest of a dataset: one digest for each record, source and the whole, with proofs.

The tree is never held in one place. Its nodes are handled in the order of
their labels (group, level, place), which is that of Spark's external sort:

- Upwards, every node's digest is a message to its parent. A task reads the
  nodes of whole subtrees of bounded size in order, hands their digests on
  from level to level, and sends the subtree's top to the next round, which
  does the same with the tops. So each round shrinks a group by a factor of
  thousands.
- Then the order is reversed: each top node sends the rest of the proof, from
  itself to the root, down to the nodes below it, where every level puts its
  own step in front.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm.components import stored

FANOUT = 3
LEVELS = 8  # levels that one task climbs in a subtree
OWN = "*"   # stands for the node's own digest in a step of its proof
NODES = "grp string, place long, size long, digest string"
WIDTH = FANOUT**LEVELS


def record_digest(columns: list[Column]) -> Column:
    """SHA-256 (lowercase hex) of a record: each value as its length in bytes, ``:`` and its text; ``-`` for null."""
    shown = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in shown]), 256)


def placed(df: DataFrame, group: str | None, order: list[str], name: str) -> DataFrame:
    """Add ``place`` (from 0) in ``order`` within each ``group``, and the group's ``size``; stores the rows.

    Rows are sorted into ranges, so that a group of any size is spread over
    many tasks. What is added up across ranges is one count for each group and range.
    """
    keys = [group] if group else []
    ranged = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    rows = stored(ranged.withColumn("__row", F.monotonically_increasing_id()), name)
    part = F.shiftright("__row", 33)
    counts = rows.groupBy(*keys, part.alias("__part")).agg(F.count(F.lit(1)).alias("n"), F.min("__row").alias("first"))
    own = Window.partitionBy(*keys)
    before = own.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        *[F.col(k).alias("__group") for k in keys], "__part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(own).alias("size"))
    same = part == F.col("__part")
    if group:
        same = same & F.col(group).eqNullSafe(F.col("__group"))
    return rows.join(counts, same).select(*df.columns, (F.col("__row") + F.col("shift")).alias("place"), "size")


def joined_runs(digests: list[str]) -> list[str]:
    """The parents of a level: a digest of every ``FANOUT`` digests in a row."""
    return [sha256("".join(digests[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(digests), FANOUT)]


def levels_to_climb(size: int) -> int:
    """Levels from ``size`` nodes to the top of their tree, ``LEVELS`` at most."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str | None, int, list[tuple]]]:
    """(grp, number, rows) of every subtree in sorted rows whose first columns are grp and place."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for (grp, number), own in groupby(rows, key=lambda r: (r[0], r[1] // WIDTH)):
        yield grp, number, list(own)


def in_order(nodes: DataFrame) -> DataFrame:
    """``nodes`` dealt to tasks by subtree, each in the order of its labels; messages (size 0) come first."""
    return nodes.repartition("grp", F.floor(F.col("place") / F.lit(WIDTH))).sortWithinPartitions("grp", "place", "size")


def tops(nodes: DataFrame) -> DataFrame:
    """The top node of every subtree of ``nodes``, as nodes of the round above."""
    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = (top_of(*subtree) for subtree in subtrees(batches))
        while out := list(islice(done, 10_000)):
            grp, place, size, digest = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(grp, pa.string()), pa.array(place), pa.array(size),
                                              pa.array(digest)], names=["grp", "place", "size", "digest"])

    def top_of(grp: str | None, number: int, rows: list[tuple]) -> tuple[str | None, int, int, str]:
        digests, size = [r[3] for r in rows], rows[0][2]
        for _ in range(levels_to_climb(size)):
            digests = joined_runs(digests)
        return grp, number, -(-size // WIDTH), digests[0]

    return in_order(nodes.select("grp", "place", "size", "digest")).mapInArrow(climb, NODES)


def own_proofs(digests: list[str], levels: int, above: list[str]) -> list[list[str]]:
    """The proof of each node of a subtree, given that of its top."""
    held = [digests]
    for _ in range(levels):
        held.append(joined_runs(held[-1]))
    proofs = [above]
    for level in reversed(held[:-1]):
        below = []
        for i in range(len(level)):
            run = level[i - i % FANOUT:i - i % FANOUT + FANOUT]
            run[i % FANOUT] = OWN
            below.append(["".join(run), *proofs[i // FANOUT]])
        proofs = below
    return proofs


def sent_down(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(grp, place, record, roots, proof) of ``nodes``, given the same of each subtree's top."""
    messages = above.select("grp", (F.col("place") * WIDTH).alias("place"), F.lit(0).cast("long").alias("size"),
                            F.lit("").alias("digest"), F.lit(None).cast(nodes.schema["record"].dataType).alias("record"),
                            "roots", "proof")
    nothing = F.lit(None).cast("array<string>")
    queue = in_order(nodes.select("grp", "place", "size", "digest", "record", nothing.alias("roots"),
                                  nothing.alias("proof")).unionByName(messages))
    schema = queue.drop("size", "digest").schema

    def descend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(name).type for name in schema.names]
        for grp, _, (top, *rows) in subtrees(chain([first], batches)):
            proofs = own_proofs([r[3] for r in rows], levels_to_climb(rows[0][2]), top[6])
            columns = [[grp] * len(rows), [r[1] for r in rows], [r[4] for r in rows], [top[5]] * len(rows), proofs]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return queue.mapInArrow(descend, schema)


def climbed(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and those of every round above, up to the one that has a single node for each group."""
    rounds, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while size > 1 or len(rounds) == 1:
        above = tops(rounds[-1]).withColumn("record", F.lit(None).cast("string"))
        rounds.append(stored(above, "manifest-nodes"))
        size = -(-size // WIDTH)
    return rounds


def descended(rounds: list[DataFrame], top: DataFrame) -> DataFrame:
    """The ``roots`` and ``proof`` of the first of ``rounds``, given those of the last."""
    for nodes in reversed(rounds[1:-1]):
        top = stored(sent_down(nodes, top), "manifest-proofs")
    return sent_down(rounds[0], top)


def manifest(records: DataFrame, source: str = "source", order: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to every record, given its ``digest``.

    The records of a source, ordered by ``order`` and then by digest, are the
    leaves of its tree: every three nodes in a row are joined, level by level,
    until one is left, the subroot. The subroots, ordered by source, are the
    leaves of the tree that ends in the root. ``proof`` holds a text for each
    level up to the root: the digests that are joined there, with ``*`` in the
    place of the record's own. :func:`fold` turns it back into the root.

    A null source is a source of its own and comes first, as do null keys.
    Repeated rows are leaves of their own. An empty table gives an empty table.
    Other columns are passed on; columns that have the name of an added one are replaced.
    """
    records = records.drop("subroot", "root", "proof")
    named = records.select(F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(records.columns)]).alias("record"),
                           F.col(f"`{source}`").cast("string").alias("grp"), F.col(f"`{order}`").alias("at"),
                           F.col(f"`{digest}`").alias("digest"))
    leaves = climbed(stored(placed(named, "grp", ["at", "digest"], "manifest-leaves").drop("at"), "manifest-leaves"))
    subroots = leaves[-1].select(F.col("grp").alias("record"), "digest")
    sources = climbed(stored(placed(subroots, None, ["record"], "manifest-sources").withColumn("grp", F.lit("")),
                             "manifest-sources"))
    root = sources[-1].select("grp", "place", F.array("digest").alias("roots"), F.array().cast("array<string>").alias("proof"))
    by_source = descended(sources, root).alias("a").join(
        subroots.alias("b"), F.col("a.record").eqNullSafe(F.col("b.record")))
    top = by_source.select(F.col("a.record").alias("grp"), F.lit(0).cast("long").alias("place"),
                           F.concat(F.array("b.digest"), "a.roots").alias("roots"), "a.proof")
    proven = descended(leaves, stored(top, "manifest-proofs"))
    return proven.select(*[F.col(f"record.c{i}").alias(c) for i, c in enumerate(records.columns)],
                         F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a record's ``digest`` leads to along its ``proof``."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings(proof: Column) -> Column:
    """The digests that a record is joined with on the way up to the root, in one text."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))
