"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that finds more."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_RUN = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

TOKEN = re.compile(r"\s*(?:\w+|[^\w\s])")
STRIKING = re.compile(r"\S*[0-9:=@]\S*")
SHIFTS = (0, 1, 2, 3, 4, -1, -2)  # a token is judged by itself, four tokens before it and two after it
CHAIN = 32
BLOCK = 256
FEATURES = 1 << 13
BEGIN, INSIDE, OUTSIDE = range(3)
SAMPLE_ROWS = 8000
SAMPLE_CHAINS = 6000
KNOWN_TOKENS = 400_000
TOKENS_AT_ONCE = 500_000

NAMES = ("password", "passwd", "pwd", "pass", "passphrase", "secret", "client_secret", "token", "auth_token", "api_key",
         "apikey", "access_key", "private_key", "credentials", "Password", "PWD", "DB_PASS", "SECRET_KEY")
FORMS = ("{name}: {value}", "{name}={value}", "{name} = {value}", '{name} = "{value}"', "{name}: '{value}'",
         '"{name}": "{value}"', "--{name} {value}", "https://admin:{value}@host", "Authorization: Bearer {value}")
STARTS = ("ghp_", "sk_live_", "xoxb-", "AIza", "glpat-", "eyJ")
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the fixed patterns, in code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]


def token_features(token: str) -> list[int]:
    """Numbers of what holds for a token: its word, its shape, and whether space is before it."""
    word, apart = token.lstrip(), token[:1].isspace()
    kinds = "".join(k for k, found in (("9", any(c.isdigit() for c in word)), ("a", word != word.upper()),
                                       ("A", word != word.lower()), ("-", not word.isalnum())) if found)
    turns = len(re.findall(r"[0-9]+|[^\W\d_]+", word)) if "9" in kinds else 0
    low, size = word.lower(), min(len(word), 40) // 4
    said = ("any", f"word {low[:16]}", f"end {low[-4:]}", f"start {word[:4]}", f"kinds {kinds} {size}",
            f"turns {min(turns, 8)} {size}", f"apart {apart} {kinds}", f"capital {word[1:] != low[1:]} {size}")
    return [zlib.crc32(s.encode("utf-8", "replace")) % FEATURES for s in said]


class Vocabulary(dict):
    """Numbers for tokens as they come, with their features; 0 is the end of a text."""

    def __init__(self) -> None:
        super().__init__()
        self.features: list[list[int]] = []
        self[""]

    def __missing__(self, token: str) -> int:
        self.features.append(token_features(token))
        self[token] = len(self)
        return self[token]


def file_kind(text: str) -> str:
    """What kind of file a text is in, by its size and its share of symbols."""
    symbols = sum(text.count(c) for c in "={};")
    return f"file{min(9, int(200 * symbols / max(1, len(text))))}x{int(math.log2(len(text) + 1))}"


def made_secret(draw: random.Random, words: list[str]) -> tuple[str, str]:
    """(text, value): an invented secret in one of many forms, such as ``pwd: word-word-word``."""
    def letters(low: int, high: int, of: str = LETTERS) -> str:
        return "".join(draw.choices(of, k=draw.randint(low, high)))

    form = draw.randrange(8)
    if form not in range(1, 6):
        value = draw.choice(STARTS) + letters(16, 40)
        return draw.choice([value, value, draw.choice(FORMS).format(name=draw.choice(NAMES), value=value)]), value
    value = (letters(8, 32), draw.choice("-_.").join(draw.choices(words, k=draw.randint(2, 5))),
             draw.choice(words) + draw.choice(["", "!", "#", "$"]) + letters(1, 4, "0123456789") + draw.choice(["", "!", "?"]),
             letters(10, 40, LETTERS + "+/") + "=" * draw.randrange(3), draw.choice(words))[form - 1]
    return draw.choice(FORMS).format(name=draw.choice(NAMES), value=value), value


class Tagger:
    """A conditional random field over begin, inside and outside, for many token chains at once."""

    def __init__(self) -> None:
        self.weights = np.zeros((len(SHIFTS) + 1, FEATURES, 3))
        self.moves = np.zeros((3, 3))

    def scores(self, codes: list[np.ndarray], table: np.ndarray) -> np.ndarray:
        """Scores of the tags of each token; ``table`` has those that each token of the vocabulary gives in each place."""
        table[:, 0] = 0  # beyond the ends of a text nothing speaks for any tag
        return sum(own[at] for own, at in zip(table, codes))

    def allowed(self) -> np.ndarray:
        """Move scores; outside is never followed by inside."""
        moves = self.moves.copy()
        moves[OUTSIDE, INSIDE] = -1e9
        return moves

    def fit(self, codes: list[np.ndarray], features: np.ndarray, tags: np.ndarray, steps: int = 60,
            rate: float = 0.3) -> None:
        """Raise the likelihood of ``tags`` (chains x tokens) by gradient steps of adapted size."""
        n, length = tags.shape
        past = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            score, moves = self.scores(codes, self.weights[:, features].sum(axis=2)), self.allowed()
            ahead, back = [score[:, 0]], [np.zeros((n, 3))]
            for t in range(1, length):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + moves, axis=1) + score[:, t])
                back.insert(0, np.logaddexp.reduce(moves + (score[:, -t] + back[0])[:, None, :], axis=2))
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            slope = -np.exp(np.stack([a + b for a, b in zip(ahead, back)], axis=1) - total[:, None, None])
            np.put_along_axis(slope, tags[:, :, None], np.take_along_axis(slope, tags[:, :, None], 2) + 1, 2)
            turn = np.zeros((3, 3))
            for t in range(1, length):
                both = ahead[t - 1][:, :, None] + moves + (score[:, t] + back[t])[:, None, :] - total[:, None, None]
                turn -= np.exp(both).sum(axis=0)
                np.add.at(turn, (tags[:, t - 1], tags[:, t]), 1)
            grown = np.zeros_like(self.weights)
            for place, at in enumerate(codes):
                for tag in range(3):
                    by_token = np.bincount(at.ravel(), slope[:, :, tag].ravel(), minlength=len(features))
                    by_token[0] = 0
                    grown[place, :, tag] = np.bincount(features.ravel(), np.repeat(by_token, features.shape[1]),
                                                       minlength=FEATURES)
            for own, gradient, seen in ((self.weights, grown - 0.1 * self.weights, past[0]), (self.moves, turn, past[1])):
                seen += gradient**2
                own += rate * gradient / np.sqrt(seen + 1e-8)

    def decode(self, score: np.ndarray) -> np.ndarray:
        """The likeliest tags of one long chain, by Viterbi's algorithm on all its blocks at once.

        Each block is solved for every tag that may come before it; then the blocks are put together.
        """
        n, moves = len(score), self.allowed()
        blocks = -(-n // BLOCK)
        score = np.concatenate([score, np.tile([-1e9, -1e9, 0.0], (blocks * BLOCK - n, 1))]).reshape(blocks, BLOCK, 3)
        best = np.tile(np.where(np.eye(3, dtype=bool), 0.0, -1e12), (blocks, 1, 1))
        came = np.empty((BLOCK, blocks, 3, 3), dtype=np.int8)
        for t in range(BLOCK):
            routes = [best[:, :, k, None] + moves[k] for k in range(3)]
            first = np.maximum(routes[0], routes[1])
            came[t] = np.where(routes[2] >= first, 2, routes[1] > routes[0])
            best = np.maximum(first, routes[2]) + score[:, t, None, :]
        total, origins = np.array([-1e12, -1e12, 0.0]), []
        for block in best:
            routes = total[:, None] + block
            origins.append(routes.argmax(axis=0))
            total = routes.max(axis=0)
        now = np.empty(blocks + 1, dtype=np.int64)
        now[blocks] = total.argmax()
        for k in range(blocks - 1, -1, -1):
            now[k] = origins[k][now[k + 1]]
        before, tag, rows = now[:-1], now[1:], np.arange(blocks)
        tags = np.empty((blocks, BLOCK), dtype=np.int8)
        for t in range(BLOCK - 1, -1, -1):
            tags[:, t] = tag
            tag = came[t][rows, before, tag]
        return tags.ravel()[:n]

    def spans(self, texts: list[str]) -> Iterator[list[tuple[int, int]]]:
        """(start, end) of the secrets that the tagger finds in each text."""
        known, held, size = Vocabulary(), [], 0
        table = np.zeros((len(self.weights), 0, 3))
        for i, text in enumerate(texts):
            tokens = TOKEN.findall(text)
            held.append((tokens, [known[t] for t in tokens], known[file_kind(text)]))
            size += len(tokens)
            if size < TOKENS_AT_ONCE and i + 1 < len(texts):
                continue
            new = np.array(known.features[table.shape[1]:], dtype=np.int64).reshape(-1, len(known.features[0]))
            table = np.concatenate([table, sum(self.weights[:, f] for f in new.T)], axis=1)
            gap = [0] * max(SHIFTS)
            line = np.array([c for _, codes, _ in held for c in (*codes, *gap)], dtype=np.int64)
            files = np.repeat([f for _, _, f in held], [len(codes) + len(gap) for _, codes, _ in held])
            score = self.scores([*shifted(line[None]), files[None]], table)[0]
            score[line == 0] = [-1e9, -1e9, 0.0]
            tags, at = self.decode(score), 0
            for tokens, _, _ in held:
                own, found = tags[at:at + len(tokens)], []
                at += len(tokens) + len(gap)
                begins = np.flatnonzero(own == BEGIN).tolist()
                ends = np.cumsum([len(t) for t in tokens]).tolist() if begins else []
                for first in begins:
                    last = first
                    while last + 1 < len(tokens) and own[last + 1] == INSIDE:
                        last += 1
                    found.append((ends[first] - len(tokens[first].lstrip()), ends[last]))
                yield found
            held, size = [], 0
            if len(known) > KNOWN_TOKENS:
                known, table = Vocabulary(), table[:, :0]


def shifted(codes: np.ndarray) -> list[np.ndarray]:
    """For each of ``SHIFTS``, the codes of the tokens that far before (chains x tokens), 0 beyond the ends."""
    out = []
    for by in SHIFTS:
        moved = np.zeros_like(codes)
        moved[:, max(by, 0):codes.shape[1] + min(by, 0)] = codes[:, max(-by, 0):codes.shape[1] - max(by, 0)]
        out.append(moved)
    return out


def taught(texts: list[str]) -> Tagger:
    """A tagger that learns from invented secrets of many forms, set into pieces of ``texts``.

    The values that the fixed patterns find in the pieces are secrets too; all other tokens count as none.
    """
    draw, known = random.Random(7), Vocabulary()
    texts = [t for t in texts if t.strip()] or ["no text"]
    words = [w for t in texts[:500] for w in re.findall(r"[^\W\d_]{3,12}", t[:400])] or ["word"]
    chains, tags, files = [], [], []
    for k in range(SAMPLE_CHAINS):
        text = texts[draw.randrange(len(texts))]
        at = draw.randrange(len(text))
        if k % 4 == 1 and (striking := STRIKING.search(text, at)):
            at = striking.start()
        piece, values = text[max(0, at - 60):at + 100], []
        if k % 2 == 0:
            made, value = made_secret(draw, words)
            cut = piece.rfind(" ", 0, draw.randint(1, 70)) + 1
            values = [(cut + made.rindex(value), cut + made.rindex(value) + len(value))]
            piece = piece[:cut] + made + draw.choice([" ", "\n"]) + piece[cut:cut + draw.randrange(100)]
        values += [(m.start(2), m.end(2)) for m in ASSIGNED.finditer(piece) if len(m[2]) >= 12]
        values += [m.span() for pattern in (ACCESS_KEY, HEX_RUN) for m in pattern.finditer(piece)]
        own, end, inside = [], 0, False
        tokens = TOKEN.findall(piece)[:CHAIN]
        for token in tokens:
            end += len(token)
            start = end - len(token.lstrip())
            now = any(start < b and a < end for a, b in values)
            own.append((INSIDE if inside else BEGIN) if now else OUTSIDE)
            inside = now
        rest = CHAIN - len(tokens)
        chains.append([known[t] for t in tokens] + [0] * rest)
        tags.append(own + [OUTSIDE] * rest)
        files.append([known[file_kind(draw.choice([text, piece]))]] * CHAIN)
    tagger = Tagger()
    tagger.fit([*shifted(np.array(chains)), np.array(files)], np.array(known.features), np.array(tags))
    return tagger


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Tagger:
    """Teach a tagger on at most ``sample_rows`` documents, drawn by a hash of their key, in one task."""
    sample = (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
              .where(F.length("text") > 0))
    chosen = sample.select("key").orderBy(F.xxhash64("key"), "key").limit(sample_rows)
    sample = sample.join(F.broadcast(chosen), "key", "left_semi").select("text").repartition(1)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = taught([t for batch in batches for t in batch.column(0).to_pylist()])
        yield pa.RecordBatch.from_arrays([pa.array([tagger.weights.tobytes()]), pa.array([tagger.moves.tobytes()])],
                                         names=["weights", "moves"])

    tagger = Tagger()
    for row in sample.mapInArrow(learn, "weights binary, moves binary").collect():
        tagger.weights = np.frombuffer(row["weights"]).reshape(-1, FEATURES, 3)
        tagger.moves = np.frombuffer(row["moves"]).reshape(3, 3)
    return tagger


def find_secrets(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``secrets``: (kind, start, end) in code points, by start, then kind.

    Matches of the fixed patterns always stay; the tagger adds spans that none
    of them touches. Null and empty texts hold no secrets. Documents are read one
    by one, so repeated rows get equal results. Other columns are passed on; a column named ``secrets`` is replaced.
    """
    kept = docs.drop("secrets")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                         T.StructField("end", T.LongType())])
    schema = T.StructType([*kept.schema.fields, T.StructField("secrets", T.ArrayType(span))])
    place = kept.columns.index(text)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = []
            texts = [value or "" for value in batch.column(place).to_pylist()]
            for own, tagged in zip(texts, tagger.spans(texts)):
                spans = pattern_spans(own)
                spans += [(a, 3, b) for a, b in tagged if not any(a < e and s < b for s, _, e in spans)]
                found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=schema.names)

    return kept.mapInArrow(scan, schema)
