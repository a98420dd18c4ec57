"""Grouping spelling variants: rare words one letter away from a far more common one.

Two words one edit apart agree on their first or on their last letters, so they meet among the words
that share that half. There a bit-sliced index answers all words at once: for each position and
letter it has a bitset of the words with that letter there. Walking along a word, the bitset of the
words without an error so far and those of the words with one letter replaced, left out or added are
carried on together, 64 words to a machine word; shifted positions stand for the letter too many.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermohub.llm.storage import discard, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times more common a word's form must be.
TIMES = 10
#: Words of a group that are indexed together; larger groups are cut into parts that meet in pairs.
PART_WORDS = 4096
#: Letters that a task takes at once, on average.
PACK_LETTERS = 1_000_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Each word with enough letters and occurrences: word and n.

    Words are the longest runs of the letters A-Z, a-z and À-ÿ; A-Z count as a-z. A null text has none.
    """
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    long = F.filter(words, lambda word: F.length(word) >= least_letters)
    counts = docs.select(F.explode(long).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def meeting_places(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Deal words out to cells in which every two that are one edit apart meet.

    Words of c and of c + 1 letters meet by their first half (of c // 2 letters) and, for edits in
    there, by the c - c // 2 letters at their end. Adds c, last (whether they meet by their ends), the
    cell, and part; in a crossing cell only words of different parts are compared.
    """
    size = F.length("word")
    keys = F.array(
        F.struct(F.lit(False).alias("last"), F.expr("left(word, c div 2)").alias("shared")),
        F.struct(F.lit(True).alias("last"), F.expr("right(word, c - c div 2)").alias("shared")),
    )
    placed = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("c")).select("*", F.explode(keys).alias("key"))
    placed = placed.select("word", "n", "c", "key.last", F.xxhash64("c", "key.last", "key.shared").alias("group"))
    groups = placed.groupBy("group").count().where("count > 1")
    parts = F.ceil(F.col("count") / part_words).cast("int")
    dealt = (
        placed.join(groups, "group")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    cell = F.xxhash64("group", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select("word", "n", "c", "last", cell.alias("cell"), "part", (F.col("part") != F.col("other")).alias("crossing"))


def bits(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def one_edit_apart(letters: np.ndarray, sizes: np.ndarray, c: int, last: bool) -> np.ndarray:
    """For each word of a cell, the bitset of the words that are one edit away.

    ``letters`` has a row of code points per word, with zeros behind the word. Words have c or c + 1
    letters; two of c + 1 are not compared. With ``last``, pairs that share their first half are left
    out, since they meet there.
    """
    values, codes = np.unique(letters, return_inverse=True)
    codes = codes.reshape(letters.shape)
    each = np.arange(len(values))[:, None]
    index = np.stack([bits(column == each) for column in codes.T])  # position, letter -> words
    has_size = {size: bits(sizes == size) for size in (c, c + 1)}
    found = np.zeros((len(letters), index.shape[-1]), np.uint64)

    # words of c letters look for those of c letters (one replaced) and of c + 1 (one added)
    short = np.flatnonzero(sizes == c)
    if len(short):
        exact = np.full((len(short), index.shape[-1]), ~np.uint64(0))
        replaced, added = np.zeros_like(exact), np.zeros_like(exact)
        half = None
        for i in range(c):
            if i == c // 2:
                half = exact
            here, ahead = index[i, codes[short, i]], index[i + 1, codes[short, i]]
            added = (added | exact) & ahead
            replaced = (replaced & here) | (exact & ~here)
            exact = exact & here
        found[short] = (replaced & has_size[c]) | ((added | exact) & has_size[c + 1])
        if last:
            found[short] &= ~half
    # and words of c + 1 letters for those of c (one left out)
    long = np.flatnonzero(sizes == c + 1)
    if len(long) and len(short):
        exact = np.full((len(long), index.shape[-1]), ~np.uint64(0))
        dropped = np.zeros_like(exact)
        half = None
        for i in range(c + 1):
            if i == c // 2:
                half = exact
            before = index[i - 1, codes[long, i]] if i else np.uint64(0)
            dropped = (dropped & before) | exact
            exact = exact & index[i, codes[long, i]]
        found[long] = dropped & has_size[c]
        if last:
            found[long] &= ~half
    return found


def near_words(dealt: DataFrame) -> DataFrame:
    """Per word and cell with near words: how many there are (n_near), and the most common one (form, form_n)."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    packs = -(-(dealt.agg(F.sum("c")).first()[0] or 1) // PACK_LETTERS)

    def compare(pack: pa.Table) -> pa.Table:
        # the most common word of a cell comes first, then the first in code-point order
        pack = pack.sort_by([("cell", "ascending"), ("n", "descending"), ("word", "ascending")])
        cell, n = pack["cell"].to_numpy(), pack["n"].to_numpy()
        words, sizes = pack["word"].to_pylist(), pc.utf8_length(pack["word"]).to_numpy()
        c, last, part, crossing = (pack[name].to_numpy() for name in ("c", "last", "part", "crossing"))
        bounds = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
        found = [np.empty((3, 0), np.int64)]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start < 2:
                continue
            rows = slice(start, end)
            letters = np.array(words[rows], dtype=f"U{c[start] + 2}").view(np.uint32).reshape(end - start, -1)
            near = one_edit_apart(letters, sizes[rows], int(c[start]), bool(last[start]))
            if crossing[start]:
                low = part[rows] == part[rows].min()
                near &= np.where(low[:, None], bits(~low), bits(low))
            some = np.flatnonzero(near.any(1))
            near = near[some]
            block = (near != 0).argmax(1)
            lowest = near[np.arange(len(some)), block]
            best = block * 64 + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
            found.append(np.stack([some + start, np.bitwise_count(near).sum(1), best + start]).astype(np.int64))
        row, count, best = np.concatenate(found, axis=1)
        return pa.table([pack["word"].take(row), count, pack["word"].take(best), n[best]], schema=schema)

    packed = dealt.withColumn("pack", F.pmod("cell", F.lit(packs)))
    return packed.groupBy("pack").applyInArrow(compare, "word string, n_near long, form string, form_n long")


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """Follow word -> form to the end of each chain, of ``longest`` steps at most: word and root."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(max(0, longest - 1).bit_length()):
        # each round doubles the steps that are behind a root
        further = roots.toDF("root", "next")
        before, roots = roots, stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        discard(before)
    return roots


def spelling_variants(words: DataFrame, times: float = TIMES, part_words: int = PART_WORDS) -> DataFrame:
    """Each word's standard form: the most common word one edit away, if ``times`` as common.

    Takes word and n, one row per word. An edit adds, drops or replaces one letter; of equally common
    words the first in code-point order counts. Returns word, form (null if there is none), root (the
    form at the end of the chain of forms, or the word itself), n, n_near (words one edit away) and
    form_n (the form's n). Rows without a word are ignored, and so are other columns. An empty table
    gives an empty result.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    dealt = stored(meeting_places(words, part_words), "spelling-cells")
    near = (
        near_words(dealt)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
        .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))
    )
    known = F.col("form_n") >= F.col("n") * times
    placed = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(known, F.col("form")).alias("form"),
            F.when(known, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    discard(dealt, words)
    # every step multiplies n by ``times`` at least, which bounds the chains
    most, steps = placed.agg(F.max("n")).first()[0] or 1, 1
    while times > 1 and times**steps < most:
        steps += 1
    roots = last_forms(placed.where("form is not null"), steps)
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(word_counts(docs))
