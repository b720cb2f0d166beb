"""Language identification by character language models with interpolated Kneser-Ney smoothing.

Spark counts the four-character strings of every language over all training texts, and derives
from them the counts, discounts and context sums of all lower orders. Each language and order has
one sorted array of packed strings beside their log probabilities. A text gets the language in which it has the lowest cross-entropy
a character; what fits none of them well, by a limit calibrated on all training texts, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.storage import free_memory, in_small_batches, return_memory, stored
from fieldwork.llm.textcodes import text_slices

ORDER = 4
#: Log probability of a letter that a language does not have.
FLOOR = -14.0
#: Quantiles of the scores of training texts are off by at most one in this many of the texts.
QUANTILE_ACCURACY = 10_000
#: Least spread of a language's cross-entropy, and what the deviation of a text of one letter adds to it.
LEAST_SPREAD, SHORT_TEXT = 0.02, 1.5
#: Deviations that no language rejects.
LEAST_DEVIATION = 6.0
#: Characters of evidence that the score of a language weighs.
EVIDENCE = 20

#: Text that a task packs into strings at once; they take about 60 times as much memory.
SLICE_BYTES = 1 << 20

#: Strings that the driver takes at once to make models of, those of one language at least.
STRINGS_AT_ONCE = 100_000

UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point a 16-bit letter code; 0 for all that is no letter."""
    table = np.zeros(0x110000, np.uint64)
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000 and chr(c).isalpha()]
    table[points] = [c if c < 0x10000 else 1 + c % 0xFFFF for c in points]
    return table


def packed_strings(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The last four letters up to each character of each text, 16 bits each, and where texts start.

    Texts are lower-cased and each run of other characters counts as one gap, also at the start
    and the end. A text without letters has no strings.
    """
    low = [t.lower() for t in texts]
    points = np.frombuffer(" ".join([*low, ""]).encode("utf-32-le", "replace"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in low])
    letters = _letters()[points]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    text_no = np.repeat(np.arange(len(low)), np.diff(ends, prepend=0))[keep]
    letters = letters[keep]
    first = np.searchsorted(text_no, np.arange(len(low) + 1))
    codes, shifted = letters.copy(), letters
    since = np.arange(len(letters)) - first[text_no]
    for k in range(1, ORDER):
        shifted = np.append(np.uint64(0), shifted[:-1])[: len(letters)]
        codes |= np.where(since >= k, shifted, np.uint64(0)) << np.uint64(16 * k)
    return codes, first


@dataclass
class _Level:
    """Strings of one length in one language."""

    keys: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    back: np.ndarray  # log weight of the next lower order after each context


def _log_probabilities(levels: list[_Level], codes: np.ndarray) -> np.ndarray:
    """Log probability of the last character of each string; ``levels`` start from the lowest order."""
    if not levels:
        return np.full(len(codes), FLOOR, np.float32)
    level, out = levels[-1], np.empty(len(codes), np.float32)
    at, found = _looked_up(level.keys, codes)
    out[found] = level.logs[at[found]]
    rest = codes[~found]
    lower = _log_probabilities(levels[:-1], rest & np.uint64((1 << 16 * (len(levels) - 1)) - 1))
    at, found_context = _looked_up(level.contexts, rest >> np.uint64(16))
    lower[found_context] += level.back[at[found_context]]
    out[~found] = lower
    return out


def _looked_up(keys: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in the sorted ``keys``, and whether it does."""
    at = np.searchsorted(keys, codes)
    found = at < len(keys)
    found[found] = keys[at[found]] == codes[found]
    return at, found


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[list[_Level]] = field(default_factory=list)  # of each language
    expected: np.ndarray | None = None  # per language: mean cross-entropy, its spread, most allowed deviation

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability a character, by text and language, and the characters counted."""
        codes, first = packed_strings(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        length = np.diff(first)
        if len(codes):
            some = length > 0
            different, inverse = np.unique(codes, return_inverse=True)
            for i, levels in enumerate(self.levels):
                logs = _log_probabilities(levels, different)[inverse]
                sums[some, i] = np.add.reduceat(logs, first[:-1][some], dtype=np.float64)
        return -sums / np.maximum(length, 1)[:, None], length


def _statistics(counts: DataFrame) -> DataFrame:
    """``lang, length, string, n, after, discount`` of every string, from the counts of the longest ones.

    A shorter string counts the different letters seen before it. ``after`` is the sum of ``n`` over
    all strings with the same context. There are as many rows as different strings, however long the texts.
    """
    parts = []
    for length in range(ORDER, 0, -1):
        if length < ORDER:
            shorter = F.col("string").bitwiseAND(F.lit((1 << 16 * length) - 1))
            counts = counts.groupBy("lang", shorter.alias("string")).agg(F.count("*").alias("n"))
        once, twice = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        discount = F.when(once > 0, once / (once + 2 * twice)).otherwise(0.5)
        whole = counts.groupBy("lang").agg(discount.alias("discount"))
        context = F.shiftrightunsigned("string", 16).alias("context")
        contexts = counts.groupBy("lang", context).agg(F.sum("n").alias("after"))
        described = counts.join(whole, "lang").select("*", context).join(contexts, ["lang", "context"])
        parts.append(described.select("lang", F.lit(length).alias("length"), "string", "n", "after", "discount"))
    return reduce(DataFrame.union, parts)


def _levels(rows: pd.DataFrame) -> list[_Level]:
    """All orders of one language. What a context's own strings leave over goes to the next lower order."""
    levels: list[_Level] = []
    for length in range(1, ORDER + 1):
        own = rows[rows["length"] == length]
        keys = own["string"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        share = (np.maximum(own["n"] - own["discount"], 0) / own["after"]).to_numpy()[order]
        contexts, inverse = np.unique(keys >> np.uint64(16), return_inverse=True)
        back = np.clip(1 - np.bincount(inverse, share, len(contexts)), 1e-6, 1.0)
        lower = np.exp(_log_probabilities(levels, keys & np.uint64((1 << 16 * (length - 1)) - 1))) if levels else 1 / 0x10000
        logs = np.log(share + back[inverse] * lower)
        levels.append(_Level(keys, logs.astype(np.float32), contexts, np.log(back).astype(np.float32)))
    return levels


def _portions(strings: dict[str, int]) -> Iterator[list[str]]:
    """Languages whose models are made together, given the number of strings of each."""
    some, size = [], 0
    for lang in sorted(strings):
        if some and size + strings[lang] > STRINGS_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(lang)
        size += strings[lang]
    if some:
        yield some


def train(docs: DataFrame) -> LanguageModel | None:
    """Learn from all rows of ``docs(text, lang)`` with a language; None if there is no such text."""
    labelled = in_small_batches(docs, rows=1000).select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(inverse, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        for batch in text_slices(batches, size=SLICE_BYTES):
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                codes, _ = packed_strings([texts[i] for i in np.flatnonzero(langs == lang)])
                parts = totals.setdefault(lang, [])
                parts.append(np.unique(codes, return_counts=True))
                if len(parts) > 8:
                    totals[lang] = [merged(parts)]
        for lang, parts in totals.items():
            keys, counts = merged(parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(counts)], names=["lang", "string", "n"]
            )

    counts = labelled.mapInArrow(count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    counts = counts.persist()
    strings = stored(_statistics(counts), "strings")
    counts.unpersist()
    models = {}
    for some in _portions({r["lang"]: r["count"] for r in strings.groupBy("lang").count().collect()}):
        rows = strings.where(F.col("lang").isin(some)).toPandas()
        models |= {lang: _levels(own) for lang, own in rows.groupby("lang")}
        del rows
        return_memory()
    if not models:
        return None
    languages = sorted(models)
    model = LanguageModel(languages, [models[lang] for lang in languages])
    scored = labelled.select("lang", language_of(model, F.col("text")).alias("m")).where("m.length > 0")
    model.expected = _expected(stored(scored.select("lang", "m.lang_pred", "m.entropy", "m.length"), "scored"), languages)
    return model


def _expected(scored: DataFrame, languages: list[str]) -> np.ndarray:
    """Per language the median cross-entropy of its texts in ``scored``, its spread and the most allowed deviation.

    ``scored(lang, lang_pred, entropy, length)`` are training texts; those taken for another language do not count.
    """
    own = scored.where("lang = lang_pred")
    usual = own.groupBy("lang").agg(F.percentile_approx("entropy", 0.5, QUANTILE_ACCURACY).alias("mean"))
    strayed = F.greatest(F.avg(F.abs(F.col("entropy") - F.col("mean"))), F.lit(LEAST_SPREAD))
    usual = own.join(F.broadcast(usual), "lang").groupBy("lang", "mean").agg(strayed.alias("spread"))
    off = (F.col("entropy") - F.col("mean")) / (F.col("spread") + SHORT_TEXT / F.sqrt("length"))
    most = F.greatest(2 * F.percentile_approx(off, 0.999, QUANTILE_ACCURACY), F.lit(LEAST_DEVIATION))
    usual = own.join(F.broadcast(usual), "lang").groupBy("lang", "mean", "spread").agg(most.alias("most"))
    found = {r["lang"]: (r["mean"], r["spread"], r["most"]) for r in usual.collect()}
    if len(found) < len(languages):
        middle = scored.agg(F.percentile_approx("entropy", 0.5, QUANTILE_ACCURACY)).first()[0] or 0.0
        found = dict.fromkeys(languages, (middle, LEAST_SPREAD, LEAST_DEVIATION)) | found
    return np.array([found[lang] for lang in languages])


def _allowance(length, spread):
    """How far the cross-entropy of a text of some length strays from the mean of its language."""
    return spread + SHORT_TEXT / np.sqrt(np.maximum(length, 1))


def language_of(model: LanguageModel | None, text: Column) -> Column:
    """A struct with ``lang_pred``, ``score`` (0 to 1), ``entropy``, ``length`` in letters and ``rejected``.

    A text that is null or has no letters is undetermined (``und``), scores 0 and is rejected, as
    are all texts if there is no model. Others always get the best language, and are rejected if
    their cross-entropy in it is far above what is usual for a text of their length.
    """

    @F.pandas_udf("lang_pred string, score double, entropy double, length long, rejected boolean")
    def measure(texts: pd.Series) -> pd.DataFrame:
        free_memory()
        values, parts, a = texts.fillna("").tolist(), [], 0
        while a < len(values):
            b, size = a + 1, len(values[a])
            while b < len(values) and size + len(values[b]) < SLICE_BYTES // 4:
                size += len(values[b])
                b += 1
            parts.append(_judged(model, values[a:b]))
            a = b
        return pd.concat(parts, ignore_index=True) if parts else _judged(None, [])

    return measure(text)


def _judged(model: LanguageModel | None, texts: list[str]) -> pd.DataFrame:
    """The fields of ``language_of`` for some texts at once."""
    if model is None:
        n = len(texts)
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * n, "score": [0.0] * n, "entropy": [0.0] * n, "length": [0] * n, "rejected": [True] * n})
    entropy, length = model.cross_entropies(texts)
    best, least = entropy.argmin(axis=1), entropy.min(axis=1)
    score = 1 / np.exp(-EVIDENCE * (entropy - least[:, None])).sum(axis=1)
    rejected = length == 0
    if model.expected is not None:
        mean, spread, most = model.expected[best].T
        rejected = rejected | (least > mean + most * _allowance(length, spread))
    names = np.where(length > 0, np.array(model.languages, dtype=object)[best], UNDETERMINED)
    return pd.DataFrame({"lang_pred": names, "score": np.where(length > 0, score, 0.0), "entropy": least, "length": length, "rejected": rejected})


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training leaves out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
