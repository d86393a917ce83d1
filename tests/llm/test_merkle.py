"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spikewatch.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """(top digest, the siblings of each leaf from the bottom to the top in one text)."""
    level, members, proofs = leaves, [[i] for i in range(len(leaves))], ["" for _ in leaves]
    while len(level) > 1:
        above, held = [], []
        for i in range(0, len(level), 3):
            run = level[i:i + 3]
            for k in range(len(run)):
                for leaf in members[i + k]:
                    proofs[leaf] += "".join(run[:k] + run[k + 1:])
            above.append(digest(*run))
            held.append([leaf for own in members[i:i + 3] for leaf in own])
        level, members = above, held
    return level[0], proofs


@pytest.mark.parametrize("levels", [merkle.LEVELS, 2])
def test_manifest_equals_a_plain_tree(spark, levels, monkeypatch):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # small subtrees, so that the sweeps take several rounds
    monkeypatch.setattr(merkle, "WIDTH", 3**levels)
    draw = random.Random(1)
    sources = [None, "a", "B", "é", "", "z"]
    rows = [(i, draw.choice([None, "a", "a", "a", "é", ""]), f"text {i}", "own") for i in range(150)]
    rows += [(900, "B", None, None), (901, "z", "", "own"), (901, "z", "", "own"), (None, "z", "x", "own")]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    records = docs.withColumn("leaf", merkle.record_digest([F.col(c) for c in ("doc_id", "source", "text")]))
    found = merkle.manifest(records).select(
        "doc_id", "source", "text", "leaf", "subroot", "root", merkle.siblings(F.col("proof")).alias("siblings"),
        merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
        merkle.fold(F.sha2(F.lit("altered"), 256), F.col("proof")).alias("altered")).collect()

    def shown(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees, want = {}, {}
    for source in sources:
        own = sorted((-1 if i is None else i, digest(shown(i), shown(s), shown(t))) for i, s, t, _ in rows if s == source)
        trees[source] = (own, *plain_tree([leaf for _, leaf in own]))
    named = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, upper = plain_tree([trees[s][1] for s in named])
    for source, above in zip(named, upper):
        own, subroot, proofs = trees[source]
        for (key, leaf), proof in zip(own, proofs):
            want.setdefault((key, source, leaf), []).append((subroot, root, proof + above))
    got = {}
    for r in found:
        assert r["folded"] == r["root"] != r["altered"]
        got.setdefault((-1 if r["doc_id"] is None else r["doc_id"], r["source"], r["leaf"]), []).append(
            (r["subroot"], r["root"], r["siblings"]))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, "a", "d1")], "doc_id long, source string, leaf string")
    assert [tuple(r) for r in merkle.manifest(one).collect()] == [(1, "a", "d1", "d1", "d1", [])]
    assert merkle.manifest(one.limit(0)).count() == 0
