"""Spelling variants against a comparison of every two words."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import ODD, documents
from thermohub.llm.spelling_variants import document_spellings, spelling_variants, word_counts


def edits(word: str, letters: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + c + b for a, b in cut for c in letters}
    return (found | {a + c + b[1:] for a, b in cut if b for c in letters}) - {word}


def brute_force(counts: dict[str, int]) -> list[tuple]:
    letters, forms, near = "".join(sorted(set("".join(counts)))), {}, {}
    for word, n in counts.items():
        near[word] = edits(word, letters) & counts.keys()
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    result = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        result.append((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return result


@pytest.mark.parametrize("part_words", [4096, 5])
def test_variants_equal_those_of_all_pairs(spark, part_words):
    pick = random.Random(4)
    words = {"".join(pick.choices("abÿ", k=pick.randint(1, 9))) for _ in range(1500)}
    words |= {"a" * k for k in range(1, 12)} | {"recieve", "receive", "received", "receives", "recceive"}
    counts = {word: int(10 ** pick.uniform(0, 5)) for word in words}
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), part_words=part_words).collect()]
    assert sorted(got, key=str) == sorted(brute_force(counts), key=str)


def test_words_of_documents(spark):
    text = "Straßen-Straßen ÉLÉPHANT éléphant élÉphant. elephant2elephant Elephants " + "language " * 20 + "langage langage"
    docs = documents(spark, [*ODD, (1, text), (1, text), (2, "x" * 50_000), (3, "x" * 50_000)])
    low = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    words = re.findall("[a-zÀ-ÿ]+", low(f"{text} {text} {'x' * 50_000} {'x' * 50_000}"))
    want = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n > 1}
    assert {r.word: r.n for r in word_counts(docs).collect()} == want
    found = {r.word: (r.form, r.n_near) for r in document_spellings(docs).collect()}
    assert found["langage"] == ("language", 1) and found["language"] == (None, 1)


def test_an_empty_table_gives_an_empty_result(spark):
    assert document_spellings(documents(spark, [])).count() == 0
