"""Spelling variants against a version that compares all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fieldwork.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(seed: int, letters: str, sizes: range, count: int) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(count)})


@pytest.mark.parametrize("letters", ["ab", "abcdé"])
def test_composition_accepts_each_near_pair_once(letters):
    words = some_words(1, letters, range(0, 7), 150)
    got = Counter(frozenset((words[a], words[b])) for a, b in spelling.one_edit_apart(spelling.Acceptor(words)))
    assert got == {frozenset((a, b)): 1 for a in words for b in words if a < b and one_edit(a, b)}


def test_equal_ends_share_states():
    assert len(spelling.Acceptor(["singing", "swinging", "winging"]).final) < len("singing") + len("swing") + 3


@pytest.mark.parametrize("most_words", [0, 4, 1000])
def test_forms_match_all_pairs(spark, most_words):
    """Made-up words of few letters, many of them near each other, with ties and chains of forms."""
    rng = random.Random(2)
    n = {w: rng.choice([5, 6, 30, 30, 150, 900, 5000]) for w in some_words(5, "abz", range(6, 10), 500)}
    n |= {"éclairs": 5, "eclairs": 40, "x" * 3000: 5, "x" * 3001: 25}
    form, near = {}, {}
    for w in n:
        near[w] = [v for v in n if one_edit(v, w)]
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}
    got = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long"), most_words).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert any(form[w] and form[form[w]] for w in n)


def test_letter_runs_and_counts(spark):
    texts = [None, "", "Résumés, résumés x short", "ABCDEFÀ×÷ÿ1abcdefg", "āabcdefā ﬁabcdefﬁ"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, run string")
    want = []
    for i, t in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), t or "")
        want += [(i, r) for r in re.findall("[a-zÀ-ÿ]+", lowered) if len(r) >= 6]
    runs = spelling.letter_runs(docs, 6)
    assert sorted(map(tuple, runs.collect())) == sorted(want)
    counted = spelling.word_counts(runs.withColumnRenamed("run", "word"), 7, 2).collect()
    assert [tuple(r) for r in counted] == [("résumés", 2)]
    empty = spelling.spelling_variants(spark.createDataFrame([], "word string, n long"))
    assert empty.count() == 0
