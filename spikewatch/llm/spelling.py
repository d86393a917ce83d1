"""Groups of spelling variants: rare words that are one letter away from a far more frequent one.

No two words are compared pair by pair. A word's edits are generated and looked
up in Bloom filters of the whole vocabulary, one for each word length, that
every task holds. Only edits that a filter knows are shuffled, to a join with
the vocabulary that drops the filter's false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.components import stored
from spikewatch.llm.wordhash import BASE, BASE_INVERSE, mix, powers

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
BITS_PER_WORD = 16
MAX_FILTER_BYTES = 64 << 20  # all filters together; beyond it they only let more through to the join
BLOCK_WORDS = 8              # 64-bit words in a block: all bits of an entry lie in one cache line
BITS_SET = 6
WORDS_AT_ONCE = 20_000
WORDS_PER_TASK = 100_000


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, words): the runs of letters of every text in order, with A-Z in lower case; null texts have none."""
    own = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    # lower() would also change these letters, or turn them into ones of a to z.
    lowered = F.when(own.rlike(r"[À-Þ\u0130\u212A\u212B]"), F.translate(own, UPPER, LOWER)).otherwise(F.lower(own))
    return docs.select(F.col(f"`{key}`"), F.regexp_extract_all(lowered, F.lit(LETTER_RUN), F.lit(0)).alias("words"))


def vocabulary(runs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """(word, n) of the words that are long and frequent enough in the ``words`` of all rows."""
    long = F.filter("words", lambda w: F.length(w) >= least_letters)
    return (runs.select(F.explode(long).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def letters_by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, code points as a matrix) for the words of each length, some thousands at once."""
    words = np.array(words, dtype=object)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        every = np.flatnonzero(lengths == length)
        for at in np.split(every, range(WORDS_AT_ONCE, len(every), WORDS_AT_ONCE)):
            joined = "".join(words[at]).encode("utf-32-le", "surrogatepass")
            yield at, np.frombuffer(joined, dtype=np.uint32).reshape(-1, length).astype(np.uint64)


def word_hash(letters: np.ndarray) -> np.ndarray:
    """A hash of each row of code points that can be updated for an edit."""
    return (letters * powers(BASE, letters.shape[1])).sum(axis=1, dtype=np.uint64)


class LengthFilters:
    """One blocked Bloom filter for each word length, within a single array of bounded size."""

    def __init__(self, counts: dict[int, int], bits: np.ndarray | None = None):
        total = sum(counts.values())
        block_bits = 64 * BLOCK_WORDS
        room = min(MAX_FILTER_BYTES * 8, max(total, 1) * BITS_PER_WORD)
        self.counts, self.first, self.blocks, at = counts, {}, {}, 0
        for length, n in sorted(counts.items()):
            self.first[length], self.blocks[length] = at, max(1, math.floor(room * n / max(total, 1) / block_bits))
            at += self.blocks[length]
        self.bits = np.zeros(at * BLOCK_WORDS, dtype=np.uint64) if bits is None else bits

    def blocks_of(self, length: int, spread: np.ndarray) -> np.ndarray:
        """Index of the first 64-bit word of each entry's block."""
        block = ((spread >> np.uint64(32)) * np.uint64(self.blocks[length])) >> np.uint64(32)
        return (block + np.uint64(self.first[length])) * np.uint64(BLOCK_WORDS)

    def add(self, length: int, hashes: np.ndarray) -> None:
        spread = mix(hashes)
        start, more = self.blocks_of(length, spread), mix(spread + BASE)
        for bits in (spread, *[more >> np.uint64(9 * k) for k in range(BITS_SET - 1)]):
            word, bit = start + (bits & np.uint64(7)), (bits >> np.uint64(3)) & np.uint64(63)
            np.bitwise_or.at(self.bits, word.astype(np.int64), np.uint64(1) << bit)

    def known(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Positions of the hashes that may be those of a word of ``length``."""
        if length not in self.first:
            return np.zeros(0, dtype=np.int64)
        bits = mix(hashes)
        start, left = self.blocks_of(length, bits), np.arange(len(hashes))
        for k in range(BITS_SET):
            held = self.bits[(start + (bits & np.uint64(7))).astype(np.int64)] >> ((bits >> np.uint64(3)) & np.uint64(63))
            stay = np.flatnonzero(held & np.uint64(1))
            left, start = left[stay], start[stay]
            bits = mix(bits[stay] + BASE) if k == 0 else bits[stay] >> np.uint64(9)
        return left


def filled_filters(vocabulary: DataFrame) -> LengthFilters:
    """The filters of all words: filled in tasks, put together bit by bit, and at most ``MAX_FILTER_BYTES`` large."""
    counts = {r["length"]: r["n"] for r in vocabulary.groupBy(F.length("word").alias("length")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    filters = LengthFilters(counts)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = LengthFilters(counts)
        for batch in batches:
            for _, letters in letters_by_length(batch.column(0).to_pylist()):
                own.add(letters.shape[1], word_hash(letters))
        at = np.flatnonzero(own.bits)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(own.bits[at].view(np.int64))], names=["at", "bits"])

    filled = vocabulary.select("word").mapInArrow(fill, "at long, bits long")
    merged = filled.groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.bits[merged["at"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return filters


def known_edits(letters: np.ndarray, alphabet: np.ndarray, filters: LengthFilters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, edited code points) for the edits of each row that the filters know.

    Edits are one letter less, or one replaced by a later letter of the
    alphabet: seen from both sides, these are all pairs one edit apart.
    """
    n, length = letters.shape
    power, own = powers(BASE, length), word_hash(letters)
    after = own.copy()
    before = np.zeros(n, dtype=np.uint64)
    for at in range(length):
        term = letters[:, at] * power[at]
        after = after - term
        rows = filters.known(length - 1, before + after * BASE_INVERSE)
        if at:  # of equal letters in a row, leaving out any gives the same word
            rows = rows[letters[rows, at] != letters[rows, at - 1]]
        if len(rows):
            yield rows, np.delete(letters[rows], at, axis=1)
        before = before + term
        change = alphabet[None, :] - letters[:, at, None]
        later = np.flatnonzero(alphabet[None, :] > letters[:, at, None])
        found = later[filters.known(length, (own[:, None] + change * power[at]).ravel()[later])]
        if len(found):
            rows, letter = np.divmod(found, len(alphabet))
            edited = letters[rows]
            edited[:, at] = alphabet[letter]
            yield rows, edited


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of words one inserted, deleted or replaced letter apart, both ways round."""
    filters = filled_filters(vocabulary)
    context = vocabulary.sparkSession.sparkContext
    shared = context.broadcast((filters.counts, filters.bits))
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).where("c != ''").distinct()
    alphabet = np.array(sorted(ord(r["c"]) for r in letters.collect()), dtype=np.uint64)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = LengthFilters(*shared.value), pa.Table.from_batches(batches, pa.schema(
            [("word", pa.string()), ("n", pa.int64())]))
        words, counts = own["word"].to_pylist(), own["n"].to_numpy()
        for at, letters in letters_by_length(words):
            for rows, edited in known_edits(letters, alphabet, held):
                near = [bytes(e).decode("utf-32-le", "surrogatepass") for e in edited.astype("<u4")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[i] for i in at[rows]], pa.string()), pa.array(counts[at[rows]]), pa.array(near, pa.string())],
                    names=["word", "n", "near"])

    tasks = max(context.defaultParallelism, math.ceil(sum(filters.counts.values()) / WORDS_PER_TASK))
    found = vocabulary.select("word", "n").repartition(tasks).mapInArrow(probe, "word string, n long, near string")
    pairs = found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.inline(F.array(F.struct("word", "near", "near_n"),
                            F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both)


def group_variants(vocabulary: DataFrame, ratio: float = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``vocabulary`` (word, n).

    Words are near when one inserted, deleted or replaced letter turns one into
    the other. ``form`` is the most frequent near word, the first by code point
    of equals, if it is at least ``ratio`` times as frequent as the word itself;
    ``root`` is where the forms lead to. An empty vocabulary gives an empty
    table; the words must be distinct, without nulls.
    """
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    chosen = F.col("best.near_n") >= F.lit(ratio) * F.col("n")
    words = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, F.col("best.near_n")).alias("form_n")), "word-forms")
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent, which bounds the chain; every round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, ratio)) + 1
    for _ in range(math.ceil(math.log2(steps))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return words.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
