"""Phrases against a plain count of every run of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import SCHEMA
from thermohub.llm.phrase_trie import build
from thermohub.llm.phrases import chunks, exact_score, frequent_phrases, mine_phrases


def corpus(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", None, 1, "x", None, None) for i, (lang, text) in enumerate(rows)], SCHEMA)


def brute_force(rows: list[tuple], least: int, top: int) -> list[tuple]:
    found, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    kept = {key: n for key, n in found.items() if n >= least and len(key) > 2}
    result = []
    for lang in total:
        scored = []
        for (own, *phrase), a in kept.items():
            inside = lambda longer: any(longer[i : i + len(phrase)] == tuple(phrase) for i in range(1, len(longer)))
            if own != lang or any(len(k) > len(phrase) + 1 and k[0] == lang and n >= a and inside(k) for k, n in kept.items()):
                continue
            cuts = [(found[lang, *phrase[:k]], found[lang, *phrase[k:]]) for k in range(1, len(phrase))]
            score, _, (l, r) = min((1000 * a * total[lang] // (l * r), k, (l, r)) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return result


def made_up(seed: int, words: int) -> str:
    pick = random.Random(seed)
    parts = ["new york city", "New  York", "a", "the", "of the", "É x", "ein", "\tso\t", "b" * 300]
    return "".join(pick.choice(parts) + pick.choice([" ", " ", " ", ", ", "\n", "  ", ".", ""]) for _ in range(words))


def test_phrases_equal_those_of_a_plain_count(spark):
    rows = [(lang, made_up(i, 60)) for i in range(40) for lang in ("en", None)] + [("de", None), ("en", ""), ("fr", "un deux"), ("en", made_up(99, 5000))]
    for top in (2000, 7):
        got = [tuple(r) for r in mine_phrases(corpus(spark, rows), least_count=12, top=top).collect()]
        assert sorted(got) == sorted(brute_force(rows, 12, top))


def test_many_tries_find_what_one_does(spark):
    docs = corpus(spark, [("en", made_up(i, 80)) for i in range(30)])
    one, many = (frequent_phrases(docs, 10, trie_bytes=size)[0] for size in (10**6, 300))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**13 + 7, 10**15 - 1, 10**13 + 9, 10**14 + 3), (100, 10**12 + 1, 100, 101)]
    got = spark.createDataFrame(rows, "a long, n long, l long, r long").select(exact_score()).collect()
    assert [r[0] for r in got] == [1000 * a * n // (l * r) for a, n, l, r in rows]


def test_stretches_split_no_piece():
    texts = [b"one two. three", b"", b"four five six seven eight", b"nine\nten"]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    cuts = list(chunks(data, offsets, 5))
    assert [bytes(data[a:b]) for a, b in cuts] == [b"one two.", b" three", b"four five six seven eight", b"nine\n", b"ten"]


def test_an_empty_table_gives_an_empty_result(spark):
    assert mine_phrases(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_the_trie_accepts_its_keys_alone(count):
    pick = random.Random(2)
    words = lambda n: {"".join(pick.choices("abé ", k=pick.randint(1, 9))).encode() for _ in range(n)}
    keys, others = words(count), words(2000)
    trie = build(sorted(keys))
    accepted = lambda key: (state := trie.walk(key)) >= 0 and bool(trie.accepts[state])
    assert all(accepted(key) == (key in keys) for key in keys | others)
