"""The training-data operations on small tables made up for these tests, against plain versions."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from spikewatch.llm import (exact_duplicates, mixing, near_duplicates, packing, repeated_passages, secrets, sharding,
                            top_k, toxicity, url_rules)

DOCS = "doc_id long, text string, source string, shard string, kept string"


def words_of(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, nulls, empty texts and one long text."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = [None, "", "  ", "one two", "One  two", " ".join(base), " ".join(base)]
    for _ in range(60):
        changed = list(base)
        for at in draw.sample(range(120), draw.choice([1, 2, 3, 5])):
            changed[at] = f"x{draw.random()}"
        rows.append(" ".join(changed))
    rows += [" ".join([f"a{i}{k}" for k in range(30)] + base[10:35]) for i in range(5)]
    return [*rows, " ".join(f"long{draw.randrange(4000)}" for _ in range(30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 4 else None, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_exact_duplicates(docs, texts):
    first = {}
    for i, t in enumerate(texts):
        first.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), i)
    found = exact_duplicates.mark_copies(docs).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == set(first.values()) and len(found) == len(texts)
    assert exact_duplicates.mark_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [near_duplicates.BLOCK_ROWS, 8])
def test_near_duplicates(docs, texts, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", rows)
    if rows == 8:  # every limit low enough that the made-up families are split
        for name, value in (("PIVOTS", 1), ("BLOCK_SHINGLES", 500), ("BUCKET_ROWS", 4)):
            monkeypatch.setattr(near_duplicates, name, value)
    sets = []
    for t in texts:
        w = words_of(t and re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets.append({tuple(w[k:k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((parent[i], parent[j]))
                parent = [x if p == y else p for p in parent]
    found = near_duplicates.near_duplicates(docs, width=3, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_pairs_at_the_limit_are_found(spark):
    # Pairs of texts that share 72 of 90 words, which is 80 percent.
    rows = [(2 * i + k, " ".join([f"s{i}-{j}" for j in range(72)] + [f"o{i}-{k}-{j}" for j in range(9)]))
            for i in range(4000) for k in range(2)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=80)
    assert 4000 <= found.where("kept").count() <= 4001


def test_duplicate_stages_keep_one_row_of_each_text_whatever_its_key(spark):
    draw = random.Random(8)
    a, b, c, d = (" ".join(f"w{draw.random()}" for _ in range(100)) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, d), (None, a), (7, d + " end"), (8, None), (8, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    once = exact_duplicates.drop_copies(df)
    assert sorted(map(str, ((r[0], r[1] or "") for r in once.collect()))) == sorted(
        map(str, [(1, a), (1, b), (None, c), (None, d), (7, d + " end"), (8, "")]))
    for given in (df.where("doc_id is null or doc_id < 8"), once.where("doc_id is null or doc_id < 8")):
        found = near_duplicates.drop_near_duplicates(given).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, a), (1, b), (None, c), (7, d + " end")]))


def test_repeated_passages(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        w = words_of(t)
        gone = set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        expected[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    found = repeated_passages.drop_repeats(docs)
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_repeated_passages_in_rows_that_share_a_key(spark):
    first, other = (" ".join(f"{k}{i}" for i in range(30)) for k in "ab")
    rows = [(1, first), (1, first), (2, other), (2, "new " + first), (2, "short")]
    found = repeated_passages.drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == [(1, ""), (1, first), (2, other), (2, "new"), (2, "short")]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(size=8)]) for i in range(150)]
    vectors += [(150, vectors[3][1]), (151, None), (152, [float("nan")] * 8), (153, [])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = top_k.nearest(df, df.where("vec_id % 50 = 0"), 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors[:151]}
    for q in (0, 50, 100, 150):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q) == [
            (k + 1, i, -s) for k, (s, i) in enumerate(best)]


def test_shards_grow_into_the_new_one_only(docs):
    before = {r["doc_id"]: r["shard"] for r in sharding.assign_shards(docs, "doc_id", 5).collect()}
    after = sharding.assign_shards(docs, "doc_id", 6, rows_per_run=3).collect()
    assert all(r["shard"] in (before[r["doc_id"]], 5) for r in after)
    for shard in range(6):
        slots = sorted(r["slot"] for r in after if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mix_meets_its_targets(docs):
    mixed = mixing.mix_sources(docs, mixing.cycled_weights(docs, "source", [5, 2, 1]), 1.5, 2).collect()
    sizes = {r["source"]: r["source_size"] for r in mixed}
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in mixed if r["source"] == source]
        assert target <= 2 * sizes[source] and max(r["copies"] for r in own) <= 2
        assert abs(sum(r["copies"] * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1


def test_mix_leaves_texts_in_place(docs, capsys):
    mixing.mix_sources(docs, mixing.cycled_weights(docs, "source", [5, 2, 1]), 1.5, 2).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_mix_takes_some_of_equal_rows(spark):
    rows = spark.createDataFrame([(7, "one two three", "a")] * 10 + [(8, "one", None)] * 3, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), (None, 0.0)], "source string, weight double")
    copies = [r["copies"] for r in mixing.mix_sources(rows, weights, 1.1, 2).collect() if r["source"]]
    assert sorted(copies) == [1] * 9 + [2]  # the target is 33 words


def test_packing_keeps_every_id(docs, texts):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found = packing.pack(packing.token_parts(docs, folder)).toPandas()
    for doc, parts in found.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(parts["ids"]), dtype="<u4").tolist()
        assert ids == [*coder.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
    assert found.groupby("sequence_id")["length"].sum().max() <= 2048


def test_toxic_passages_are_found(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):
        text = [draw.choice("ab cd ef gh ij kl mn op".split()) + str(draw.randrange(50)) for _ in range(60)]
        if i % 4 == 0:
            text[20:23] = ["grumblesnout", "fiddlewort", "grumblesnout"]  # insults made up for this test
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    df = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.where("doc_id < 200"))
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score(df, model).collect()}
    assert all((scored[i] >= 0.5) == (toxic == 1) for i, _, toxic in rows) and scored[400] < 0.5


def test_secrets_beyond_the_patterns():
    # Credentials made up for this test.
    draw = random.Random(4)
    lines = [f'word token = "{draw.getrandbits(128):032x}" more' for _ in range(60)] + ["call 555-0101-22334 now"] * 60
    tagger = secrets.taught(lines)
    value = f"{draw.getrandbits(128):032X}"
    given = {f'word token = "{value}" more': [value], "call 555-0101-99334 now": [],
             "word pwd: correct-horse-battery more": ["correct-horse-battery"],
             "word passwd=Tr0ub4dor&3 more": ["Tr0ub4dor&3"], "word ghp_a8Kd92LmQz71PwXe55TbVn0c more":
             ["ghp_a8Kd92LmQz71PwXe55TbVn0c"], "word more": [], "": []}
    assert [[text[a:b] for a, b in found] for text, found in zip(given, tagger.spans(list(given)))] == list(given.values())
    assert not any(secrets.pattern_spans(text) for text in list(given)[1:])
    assert secrets.pattern_spans("password: short") == []


def test_url_rules(spark):
    rules = {"com/": "allow", "example.com/en/": "block"}
    urls = ["http://A.example.com/en/1", "http://b.com/x?y", "no url", None, "https://c.org/en/5#t"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in url_rules.judge_urls(df, rules).collect()}
    assert [found[i]["rule"] for i in range(5)] == ["example.com/en/", "com/", None, None, None]
    assert (found[0]["host"], found[0]["path"], found[0]["verdict"]) == ("a.example.com", "/en/1", "block")
    assert found[2]["host"] == found[3]["path"] == "" and len(found) == 5


def test_urls_are_blocked_on_evidence_about_their_own_template_only(spark):
    rules = {"net/es/": "block", "net/a/b/c/d1/": "block", "example.com/en/": "block"}
    urls = {"http://x.net/es/1": "block", "http://x.net/en/1": "allow", "http://y.org/en/1": "allow",
            "http://b.example.com/en/2": "block", "http://x.net/a/b/c/d1/": "block", "http://x.net/a/b/c/d2/": "block",
            "http://x.net/a/b/c/e/": "allow", "http://z.net/a/b/c/d2/": "allow"}
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(df, rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())


def test_urls_are_judged_by_branches_merged_with_theirs(spark):
    # Made-up URLs: on x.net, "es" ends at a blocked URL and "fr" has blocked URLs only further down.
    rules = {"net/es": "block", "net/fr/": "block", "net/ok/": "allow"}
    urls = {"http://x.net/es": "block", "http://x.net/fr/1": "block", "http://x.net/fr": "block", "http://x.net/ok/1": "allow",
            "http://x.net/ok": "allow", "http://x.net/en": "allow", "http://y.net/fr": "allow"}
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(df, rules).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values())
