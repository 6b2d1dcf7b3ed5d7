"""Collocations: phrases whose words stand together more often than apart.

A phrase can only be frequent when every shorter phrase in it is. So frequent
words are found first, then pairs of them, and so on. These first counts are
kept by hash, which may mix phrases up but never counts one too low. Then every
word of the texts stands for the longest phrase that starts there and passed,
and equal ones are added up. Parts of them go into double-array tries of
bounded size, one a task, where all phrases move on from the root byte by byte
together; the places where a word ends are counted. So the texts are read a
fixed number of times, however many phrases are frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from candela.llm.batches import parts, passing_tables, stored
from candela.llm.byte_trie import build_trie
from candela.llm.key_filter import key_filter, passes
from candela.llm.text import LOWER_VALUES, U64, byte_column, gather, mix, run_hashes, runs

Keep = Callable[[DataFrame, str], DataFrame]
# Bytes of text worked on at a time.
WINDOW = 2 << 20

# Marks that no phrase crosses: . , ; : ! ? and the line breaks 10 to 13.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_WORD = ~BREAK
_WORD[[9, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE, _END = 32, 10


class Words:
    """The words of a window of text, whose last bytes end a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, row_keys: np.ndarray):
        self.data = data
        self.starts, self.ends = runs(_WORD[data], offsets)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        breaks = np.cumsum(BREAK[data], dtype=np.int32)
        # Whether the next word follows in the same piece.
        self.joined = np.zeros(len(self.starts), bool)
        self.joined[:-1] = (breaks[self.starts[1:]] == breaks[self.ends[:-1] - 1]) & (self.row[1:] == self.row[:-1])
        self.keys = row_keys

    def hashes(self) -> np.ndarray:
        """Each word's hash within its row's language."""
        return mix(run_hashes(self.data, self.starts, self.ends, LOWER_VALUES) ^ self.keys[self.row])

    def spelt(self) -> tuple[np.ndarray, np.ndarray]:
        """All words in lower case, one byte apart: a space inside a piece, else a mark; and their starts."""
        data, at = gather(np.append(_LOWER[self.data], np.uint8(_END)), self.starts, self.ends + 1)
        data[at[1:] - 1] = np.where(self.joined, _SPACE, _END)
        return data, at


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``WINDOW`` bytes that end where a piece does."""
    at = 0
    while at < len(data):
        end = min(at + WINDOW, len(data))
        row_end = int(offsets[np.searchsorted(offsets, end)])
        while end < row_end:
            ahead = np.flatnonzero(BREAK[data[end : min(end + 4096, row_end)]])
            if len(ahead):
                end += int(ahead[0]) + 1
                break
            end = min(end + 4096, row_end)
        yield at, end
        at = end


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of every window, and the languages of its rows."""
    for batch in parts(batches):
        data, offsets = byte_column(batch.column("text"))
        keys = batch.column("lang_key").to_numpy().view(U64)
        for at, end in _windows(data, offsets):
            first, last = int(np.searchsorted(offsets, at, "right")) - 1, int(np.searchsorted(offsets, end))
            rows = np.clip(offsets[first : last + 1] - at, 0, end - at)
            yield Words(data[at:end], rows, keys[first:last]), batch.column("lang").slice(first, last - first)


def _phrases(words: Words, size: int, shorter: Broadcast | None) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the phrases of ``size`` words whose shorter phrases both passed."""
    value = words.hashes()
    hashes, whole = value, np.ones(len(value), bool)
    for k in range(1, size):
        if k == size - 1:
            whole &= passes(shorter.value, value)
        whole = whole[:-1] & whole[1:] & words.joined[: max(0, len(whole) - 1)]
        value = mix(value[:-1] * U64(0x9E3779B97F4A7C15) + hashes[k:])
    return np.flatnonzero(whole), value[whole]


def _frequent(texts: DataFrame, size: int, shorter: Broadcast | None, least: int) -> DataFrame:
    """Hashes of the phrases of ``size`` words that may occur ``least`` times."""

    def count(batches):
        for words, _ in _read(batches):
            found, n = np.unique(_phrases(words, size, shorter)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["phrase", "n"])

    return texts.mapInArrow(count, "phrase bigint, n bigint").groupBy("phrase").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least
    ).select("phrase")


def _longest_phrases(texts: DataFrame, frequent: list[Broadcast]) -> DataFrame:
    """``(lang, phrase, n)``: how many words start each phrase, when each word takes the longest one whose hash passed.

    The filters are those of one word, of two, and so on. The row of a null phrase has the number of all words.
    """

    def spell(batches):
        for words, languages in _read(batches):
            data, at = words.spelt()
            longest = np.zeros(len(words.starts), np.int64)
            for size, passing in enumerate(frequent, 1):
                first, value = _phrases(words, size, frequent[size - 2])
                longest[first[passes(passing.value, value)]] = size
            first = np.flatnonzero(longest)
            chars, bounds = gather(data, at[first], at[first + longest[first]] - 1)
            phrases = pa.Array.from_buffers(
                pa.string(), len(first), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(chars)]
            )
            found = pa.table({"lang": languages.take(pa.array(words.row[first])), "phrase": phrases, "n": np.ones(len(first), np.int64)})
            sizes = np.bincount(words.row, minlength=len(languages))
            every = pa.table({"lang": languages, "phrase": pa.nulls(len(languages), pa.string()), "n": sizes})
            whole = pa.concat_tables([found, every]).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
            yield from whole.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches()

    return texts.mapInArrow(spell, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def longest_phrases(texts: DataFrame, longest: int, least: int, keep: Keep) -> DataFrame:
    """The texts as phrases of up to ``longest`` words that may occur ``least`` times, see ``_longest_phrases``."""
    frequent: list[Broadcast] = []
    for size in range(1, longest + 1):
        hashes = keep(_frequent(texts, size, frequent[-1] if frequent else None, least), "frequent")
        frequent.append(key_filter(hashes, "phrase", hashes.count()))
    return keep(_longest_phrases(texts, frequent), "longest")


def _count_beginnings(rows: pa.Table) -> pa.Table:
    """How often each phrase begins one of the distinct ``rows``, all of which a trie holds."""
    rows = rows.combine_chunks()
    languages = rows["lang"].unique()
    number = pc.index_in(rows["lang"], languages).to_numpy()
    prefix = pa.Array.from_buffers(pa.binary(4), len(number), [None, pa.py_buffer(number.astype(">u4").tobytes())])
    data, offsets = byte_column(rows["phrase"])
    phrases = rows["phrase"].combine_chunks().cast(pa.binary())
    trie = build_trie(pc.binary_join_element_wise(prefix.cast(pa.binary()), phrases, b""))
    roots = np.array([trie.find(i.to_bytes(4, "big")) for i in range(len(languages))])
    data, live = np.append(data, np.uint8(_SPACE)), np.arange(len(number))
    state, place, found = roots[number], offsets[:-1], []
    while len(live):
        state, place = trie.step(state, data[place])[0], place + 1
        more = place < offsets[live + 1]
        word_end = ~more | (data[place] == _SPACE)
        found.append((state[word_end], live[word_end], place[word_end]))
        state, place, live = state[more], place[more], live[more]
    state, row, end = (np.concatenate(c) for c in zip(*found))
    _, one, same = np.unique(state, return_index=True, return_inverse=True)
    n = np.zeros(len(one), np.int64)
    np.add.at(n, same, rows["n"].to_numpy()[row])
    chars, bounds = gather(data, offsets[row[one]], end[one])
    phrase = pa.Array.from_buffers(pa.string(), len(one), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(chars)])
    return pa.table({"lang": rows["lang"].take(pa.array(row[one])), "phrase": phrase, "n": n})


def count_phrases(found: DataFrame, least: int, per_trie: int) -> DataFrame:
    """``(lang, phrase, n)`` of every phrase that occurs ``least`` times, from the ``longest_phrases`` of texts.

    The row of a null phrase has the number of all words of the language. A trie holds about ``per_trie`` phrases.
    """
    tries = max(1, -(-found.count() // per_trie))
    # By two words, as many phrases begin with the same one.
    trie = F.pmod(F.xxhash64("lang", F.substring_index("phrase", " ", 2)), F.lit(tries))
    parts = found.where(F.col("phrase").isNotNull()).groupBy(trie.alias("trie")).applyInArrow(
        lambda rows: _count_beginnings(rows.select(["lang", "phrase", "n"])), "lang string, phrase string, n bigint"
    )
    counts = parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return counts.unionByName(found.where(F.col("phrase").isNull()))


def _scored(counts: DataFrame, least: int) -> DataFrame:
    """Frequent phrases of two words or more, each with its lowest-scoring cut into two parts."""
    phrases = counts.where((F.col("n") >= least) & F.col("phrase").contains(" "))
    words = phrases.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = words.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals hold the product exactly where 64 bits would not.
    score = F.expr("CAST((2000000 * CAST(a AS DECIMAL(20, 0))) div (l + r) AS BIGINT)")
    return (
        cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
        .select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    )


def _part_of_longer(counts: DataFrame, least: int) -> DataFrame:
    """``(lang, phrase, longer)``: the count of the most frequent longer phrase that each phrase lies in."""
    words = F.split("phrase", " ")
    longer = counts.where((F.col("n") >= least) & (F.size(words) > 2)).select("lang", "n", words.alias("words"))
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> "
        "transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"
    )
    return longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("n").alias("longer")
    )


def mine_phrases(
    docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, top: int = 2000,
    covered: int = 80, per_trie: int = 100_000,
) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, ``least`` or
    more, is cut into two parts that occur ``l`` and ``r`` times. Its score is
    ``2000000 * a / (l + r)``, rounded down, at the cut where that is lowest: a million when the parts
    never stand apart. A phrase goes when a longer one around it occurs ``covered`` percent as often.
    ``n`` counts all words of the language. Equal scores are put in order by
    ``a``, then by the phrase's bytes.

    Null texts count as empty, null languages as ``und``. Repeated rows count
    each time. A table without frequent phrases gives no rows.
    """
    spark = docs.sparkSession
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = docs.select(F.col(text).alias("text"), language.alias("lang"), F.xxhash64(language).alias("lang_key"))
    with passing_tables(spark) as passing:
        counts = passing(count_phrases(longest_phrases(texts, longest, least, passing), least, per_trie), "counts")
        phrases = counts.where(F.col("phrase").isNotNull())
        scored = _scored(phrases, least).join(_part_of_longer(phrases, least), ["lang", "phrase"], "left")
        left = scored.where(F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(20,0)") < F.col("a") * covered))
        order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
        # A first choice within parts of a language, so that one language is not ranked in one task.
        part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(128))).orderBy(*order)
        best = left.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
        ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
        sizes = counts.where(F.col("phrase").isNull()).select("lang", "n")
        return stored(
            ranked.where(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"),
            "collocations",
        )
