"""Spelling variants: rare words one edit away from a much more frequent one.

The vocabulary acceptor is composed with a transducer that makes one edit, and with the acceptor again;
what the composition accepts are the pairs of near words. It is cut by its initial state. Two near words
share their first half or their second half, so each pair starts, forwards or backwards, from the state
that this half leads to. Each of these states is a group of words of its own and a small piece of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches, stored

LETTERS = "a-zÀ-ÿ"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A variant is at least this many times rarer than its form.
TIMES = 5
#: States with more words than this are not handed to one task but matched by joins.
MOST_WORDS = 20_000


def letter_runs(docs: DataFrame, shortest: int) -> DataFrame:
    """``doc_id, run`` for each run of at least ``shortest`` letters in ``docs(doc_id, text)``, A-Z lower-cased."""
    found = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("run"))


def word_counts(words: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n`` for each word of ``words(word)`` with ``shortest`` code points and ``least`` occurrences or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """Minimised acceptor of sorted distinct words that also numbers them.

    ``edges[s]`` maps a letter to the next state and to how many words of ``s`` come before those that
    take this edge. The number of a word is the sum of these along its path.
    """

    def __init__(self, words: list[str]) -> None:
        self.final: list[bool] = []
        self.edges: list[dict[str, tuple[int, int]]] = []
        self._sizes: list[int] = []
        self._known: dict[tuple, int] = {}
        path: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
        last = ""
        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            self._close(path, last, shared)
            path.extend((False, []) for _ in word[shared:])
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list, word: str, depth: int) -> None:
        """Turn the open states below ``depth`` into states, or into equal ones that exist."""
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][1].append((word[len(path) - 1], state))

    def _state(self, final: bool, nexts: list[tuple[str, int]]) -> int:
        key = (final, *nexts)
        if key not in self._known:
            edges, size = {}, int(final)
            for letter, state in nexts:
                edges[letter] = (state, size)
                size += self._sizes[state]
            self._known[key] = len(self.final)
            self.final.append(final)
            self.edges.append(edges)
            self._sizes.append(size)
        return self._known[key]


def one_edit_apart(acceptor: Acceptor) -> Iterator[tuple[int, int]]:
    """Numbers of all pairs of words that differ by one inserted, deleted or replaced letter, each once.

    Walks the composition of the acceptor, the one-edit transducer and the acceptor again. Up to the
    edit both sides are in one state. After it, they take the same letters.
    """
    edges, final = acceptor.edges, acceptor.final
    before = [(acceptor.start, 0)]
    while before:
        state, number = before.pop()
        after = []
        nexts = [(letter, to, number + skip) for letter, (to, skip) in edges[state].items()]
        for k, (letter, to, a) in enumerate(nexts):
            before.append((to, a))
            after += [(to, other, a, b) for _, other, b in nexts[k + 1 :]]
            # One side has an extra letter. The other goes on with a different one, else the same
            # pair would come up again one letter later.
            if final[to] and final[state]:
                yield a, number
            after += [(edges[to][x][0], other, a + edges[to][x][1], b) for x, other, b in nexts if x != letter and x in edges[to]]
        while after:
            p, q, a, b = after.pop()
            if final[p] and final[q]:
                yield a, b
            theirs = edges[q]
            for letter, (to, skip) in edges[p].items():
                if letter in theirs:
                    after.append((to, theirs[letter][0], a + skip, b + theirs[letter][1]))


def _initial_states(words: DataFrame) -> DataFrame:
    """``state(forwards, m, part), word`` for the states from which a word meets its near words.

    Words of a pair differ in length by one at most. The half is that of the shorter one, so each word
    goes to the halves for its own length and for one less.
    """
    states = F.expr("""flatten(transform(array(length(word), length(word) - 1), m -> array(
        struct(true AS forwards, m, left(word, m div 2) AS part),
        struct(false AS forwards, m, right(word, m - m div 2) AS part))))""")
    return words.select(F.explode(states).alias("state"), "word")


def _accepted_pairs(groups: DataFrame) -> DataFrame:
    """``a, b``: near words within each row of ``groups(forwards, skip, words)``.

    The first ``skip`` letters, or the last ones backwards, are those that led to the initial state.
    """

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = [], []
            for forwards, skip, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                whole = {(w if forwards else w[::-1])[skip:]: w for w in words}
                rest = sorted(whole)
                for a, b in one_edit_apart(Acceptor(rest)):
                    left.append(whole[rest[a]])
                    right.append(whole[rest[b]])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], names=["a", "b"])

    return in_small_batches(groups).mapInArrow(compose, "a string, b string")


def _joined_pairs(words: DataFrame) -> DataFrame:
    """``a, b``: near words among ``words(word)``, by joins on what is left without one letter.

    At most as many words as there are letters agree in all but one place, so no group is large.
    """
    cut = words.select("word", F.explode(F.expr("sequence(1, length(word))")).alias("at"))
    cut = cut.withColumn("rest", F.expr("concat(left(word, at - 1), substr(word, at + 1))"))
    replaced = cut.alias("x").join(cut.alias("y"), F.expr("x.rest = y.rest AND x.at = y.at AND x.word < y.word"))
    deleted = cut.alias("x").join(words.alias("y"), F.expr("x.rest = y.word"))
    return replaced.select(F.col("x.word").alias("a"), F.col("y.word").alias("b")).union(deleted.select("x.word", "y.word"))


def near_words(words: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``word, near`` for all words of the distinct ``words(word)`` that are exactly one edit apart, both ways.

    Words have at least two code points.
    """
    states = _initial_states(words)
    sizes = stored(states.groupBy("state").agg(F.count("*").alias("n")).where("n > 1"), "word-states")
    small = states.join(sizes.where(F.col("n") <= most_words).select("state"), "state")
    groups = small.groupBy("state").agg(F.collect_list("word").alias("words"))
    groups = groups.select("state.forwards", F.length("state.part").alias("skip"), "words")
    large = states.join(sizes.where(F.col("n") > most_words).select("state"), "state").select("word").distinct()
    pairs = _accepted_pairs(groups).union(_joined_pairs(large))
    both = F.explode(F.expr("array(struct(a AS word, b AS near), struct(b AS word, a AS near))"))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: the last word that following the forms leads to.

    Each step makes a word ``TIMES`` times as frequent, so ``most`` occurrences bound the steps. Each
    round doubles the steps taken.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    steps = math.log(max(most, TIMES), TIMES)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(counts: DataFrame, most_words: int = MOST_WORDS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``counts(word, n)``, whose words are distinct.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them (the first in
    code-point order on a tie), if it is ``TIMES`` times as frequent as the word or more, else null;
    ``form_n`` is its count. ``root`` is the last word that following the forms leads to, or the word.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    near = near_words(counts.select("word"), most_words)
    near = near.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    found = counts.join(best, "word", "left")
    rarer = F.col("form_n") >= TIMES * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *[F.when(rarer, F.col(c)).alias(c) for c in ("form", "form_n")])
    found = stored(found, "word-forms")
    roots = _roots(found.where("form IS NOT NULL"), counts.agg(F.max("n")).first()[0] or 0)
    found = found.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
