"""Mining phrases: runs of words that occur together far more often than their parts would suggest.

Phrases grow by a word at a time. A phrase can only be frequent if the phrase without its last word
is, so each level broadcasts a trie of the frequent phrases, finds all places of the texts where one
of them starts, and counts it there together with the word behind it. Every task counts its own
texts, and the counts are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermohub.llm.phrase_trie import Trie, build
from thermohub.llm.storage import stored, table

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
COVERED_SHARE = 100
NO_LANG = "und"
#: Bytes of the phrases in one trie (more phrases take further passes), and of text handled at once.
TRIE_BYTES = 8_000_000
CHUNK_BYTES = 3_000_000

SPACE, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of some texts, one behind the other, each closed by a space or, at the end of its piece, a line feed."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def followed(self) -> np.ndarray:
        """Whether the next word belongs to the same piece."""
        return self.text[self.ends] == 32

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from these words on."""
        starts = self.starts[first]
        sizes = self.ends[first + size - 1] - starts
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        place = np.repeat((starts - offsets[:-1]).astype(np.int32), sizes)
        place += np.arange(len(place), dtype=np.int32)
        return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(self.text[place])])


def chunks(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts that lie one behind the other into stretches of about equal size that split no piece."""
    start = 0
    while start < len(data):
        end = start + chunk_bytes
        while end < len(data):
            last = np.flatnonzero(KINDS[data[start:end]] == BREAK)[-1:] + start + 1
            text = offsets[np.searchsorted(offsets, end, "right") - 1]
            if len(last) or text > start:
                end = int(max([*last, text]))
                break
            end += chunk_bytes
        end = min(end, len(data))
        yield start, end
        start = end


def find_words(data: np.ndarray, offsets: np.ndarray, start: int, end: int) -> Words:
    """Lower-case A-Z and find the words of one stretch; ``offsets`` are where the texts start."""
    data = data[start:end]
    kinds = KINDS[data]
    edges = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end)] - start
    visible = kinds == 0
    begins, closes = visible.copy(), visible.copy()
    begins[1:] &= ~visible[:-1]
    closes[:-1] &= ~visible[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    begins[inner] = visible[inner]
    closes[inner - 1] = visible[inner - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(closes)
    rows = np.searchsorted(offsets, first + start, "right") - 1
    pieces = np.cumsum(kinds == BREAK)[first]
    ends = np.cumsum(last - first + 2) - 1
    text = np.empty(len(data[visible]) + len(first), np.uint8)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = LOWER[data[visible]]
    text[ends] = 10
    text[ends[:-1][(pieces[1:] == pieces[:-1]) & (rows[1:] == rows[:-1])]] = 32
    return Words(text, ends - (last - first + 1), ends, rows)


def frequent_starts(words: Words, size: int, trie: Trie, roots: np.ndarray) -> np.ndarray:
    """The words from which a phrase of ``size`` words runs whose first ``size - 1`` words are in the trie."""
    ends = np.zeros(len(words.text) + 1, bool)
    ends[words.ends] = True
    found = np.flatnonzero(trie.match(words.text, words.starts, roots[words.rows], ends))
    found = found[found + size - 1 < len(words.starts)]
    return found[words.followed()[found + size - 2]]


def count_phrases(texts: DataFrame, size: int, known: list[bytes] | None = None) -> DataFrame:
    """Occurrences (n) of each phrase of ``size`` words by lang, with the empty phrase for all words.

    From two words on, only phrases whose start is ``known`` count: sorted keys of language, line
    feed and the phrase without its last word.
    """
    trie = texts.sparkSession.sparkContext.broadcast(build(known)) if known is not None else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, langs = batch.column(1), batch.column(0).dictionary_encode()
            offsets = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            lang, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
            if trie is not None:
                roots = np.array([trie.value.walk(f"{name}\n".encode()) for name in names])[lang]
            for start, end in chunks(data, offsets):
                words = find_words(data, offsets[:-1], start, end)
                first = np.arange(len(words.starts)) if trie is None else frequent_starts(words, size, trie.value, roots)
                own = lang[words.rows[first]]
                for code in np.unique(own).tolist():
                    counts = pc.value_counts(words.phrases(first[own == code], size))
                    phrases, n = counts.field("values"), counts.field("counts")
                    if trie is None:
                        phrases, n = pa.concat_arrays([phrases, pa.array([""])]), pa.concat_arrays([n, pa.array([pc.sum(n).as_py()])])
                    yield pa.RecordBatch.from_arrays([pa.array([names[code]] * len(n)), phrases, n], names=["lang", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def tries(phrases: DataFrame, trie_bytes: int = TRIE_BYTES) -> Iterator[list[bytes]]:
    """The phrases as sorted keys, in parts of about ``trie_bytes``."""
    keyed = phrases.select(F.encode(F.concat_ws("\n", "lang", "phrase"), "UTF-8").alias("key"))
    size = keyed.agg(F.sum(F.length("key"))).first()[0] or 0
    parts = -(-size // trie_bytes)
    for part in range(parts):
        yield sorted(bytes(row.key) for row in keyed.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).collect())


def frequent_phrases(
    docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, trie_bytes: int = TRIE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words with enough occurrences, and the number of words per language.

    Both as lang, phrase, n; the second with an empty phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    enough = F.col("n") >= least_count
    words = stored(count_phrases(texts, 1).where(enough | (F.col("phrase") == "")), "phrases-1")
    levels = [words.where(enough & (F.col("phrase") != ""))]
    for size in range(2, longest + 1):
        parts = [stored(count_phrases(texts, size, known).where(enough), f"phrases-{size}") for known in tries(levels[-1], trie_bytes)]
        if not parts:
            break
        levels.append(reduce(DataFrame.union, parts))
    return reduce(DataFrame.union, levels), words.where("phrase = ''")


def part(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(
    docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP, covered_share: int = COVERED_SHARE
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line breaks, and the pieces into
    words at spaces and tabs. A phrase of two or more words with a occurrences is cut in two where
    it holds together least: there its score, 1000 a n / (l r) rounded down, is lowest, with l and r
    the occurrences of the two parts and n all words of the language. Phrases that (almost) only
    occur inside a longer one are left out.

    Returns lang, rank, phrase, a, l, r, n and score. A null lang is the language ``und``; a null or
    empty text has no words. Every row counts, repeated ones too. Other columns are ignored. An
    empty table gives an empty result.
    """
    found, totals = frequent_phrases(docs, least_count, longest)
    words = F.split("phrase", " ")
    sized = stored(found.select("lang", "phrase", "n", words.alias("words"), F.size(words).alias("size")), "sized-phrases")
    longer = sized.where("size > 2").select(
        "lang", "n", F.explode(F.array(part("words", 1, F.col("size") - 1), part("words", 2, F.col("size") - 1))).alias("phrase")
    )
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = (
        sized.where("size > 1")
        .join(longer, ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("n") * covered_share))
    )
    cut = free.select("lang", "phrase", F.col("n").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cut = cut.select(
        "lang", "phrase", "a", "cut", part("words", 1, F.col("cut")).alias("first"),
        part("words", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest"),
    )
    known = found.select("lang", "phrase", "n")
    scored = (
        cut.join(known.toDF("lang", "first", "l"), ["lang", "first"])
        .join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals.select("lang", "n"), "lang")
        .withColumn("score", exact_score())
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def exact_score() -> Column:
    """1000 a n / (l r), rounded down, in whole numbers of up to 38 digits."""
    return F.expr("(1000BD * cast(a as decimal(16)) * cast(n as decimal(16))) div (cast(l as decimal(16)) * cast(r as decimal(16)))")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language in all documents."""
    return mine_phrases(table(spark, data_dir, "documents"))
