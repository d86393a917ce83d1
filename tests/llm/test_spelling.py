"""Spelling variants against a plain comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spikewatch.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts: dict[str, int], ratio: float) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= ratio * n else None
        out[word] = (form, n, len(near), counts[form] if form else None)
    return out


@pytest.fixture(scope="module")
def words() -> list[str]:
    """Words made up for the test, with frequent forms, rare misspellings of them and chains of forms."""
    draw = random.Random(3)
    base = ["".join(draw.choices("abcdéß", k=draw.randint(7, 9))) for _ in range(40)] + ["aaaaaaaa", "Éaaaaaaa"]
    words = [w for w in base for _ in range(draw.choice([3, 30, 120]))]
    for word in draw.choices(words, k=150):
        at = draw.randrange(len(word))
        words += [draw.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "é" + word[at + 1:]])] * draw.choice([1, 2, 4])
    return words + ["chained"] * 2 + ["chainedx"] * 20 + ["chainedxy"] * 200 + ["short"] * 9


@pytest.mark.parametrize("filter_bytes", [spelling.MAX_FILTER_BYTES, 256])
def test_variants_equal_a_comparison_of_all_pairs(spark, words, filter_bytes, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_FILTER_BYTES", filter_bytes)  # a full filter only lets more through
    table = spark.createDataFrame([(words[i:i + 50],) for i in range(0, len(words), 50)], "words array<string>")
    found = {r["word"]: r for r in spelling.group_variants(spelling.vocabulary(table, 7, 2), 10).collect()}
    want = plain_variants({w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}, 10)
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == want
    for word, row in found.items():
        root = word
        while want[root][0]:
            root = want[root][0]
        assert row["root"] == root
    assert found["chained"]["root"] == "chainedxy" and sum(r["form"] is not None for r in found.values()) > 20


def test_empty_vocabulary_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Don't STOP Éa×b 12 x\nKK"), (None, "a"), (2, None), (3, "")], "doc_id long, text string")
    runs = spelling.letter_runs(docs)
    plain = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", docs.collect()[0]["text"])]
    assert [tuple(r) for r in runs.collect()] == [(1, plain), (None, ["a"]), (2, []), (3, [])]
    assert spelling.group_variants(spelling.vocabulary(runs, 7, 2)).count() == 0
