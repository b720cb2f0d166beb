"""Text operators against brute-force versions, on rows made up for the test."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldwork.llm import (
    decontamination,
    jaccardjoin,
    langid,
    licences,
    mixing,
    neighbours,
    personal,
    repeats,
    sampling,
    tokenfiles,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size long, component string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, a shared passage, null, blank, short and very long ones."""
    rng = random.Random(4)

    def text(n: int) -> str:
        return " ".join(rng.choice("abcdefgh") * 2 + str(rng.randrange(400)) for _ in range(n))

    base, passage = text(120), text(40)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n\t", "one", "ONE", text(30_000), f"{text(50)} {passage}\n{text(9)}", f"{passage} {text(50)}"]
    texts += [text(80) for _ in range(9)] + ["again and " * 40]
    return [(i, t, None, ["a", None, "b"][i % 3], 7, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("n,percent", [(5, 80), (4, 85)])
def test_near_duplicates_match_all_pairs(docs, rows, nothing, n, percent):
    sets = {}
    for i, t, *_ in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccardjoin.near_duplicates(docs, n, percent).collect()}
    assert got == {i: (len(s), component[i]) for i, s in sets.items()}
    assert component[2] == component[1] == 0 and component[7] == 6
    assert jaccardjoin.near_duplicates(nothing).count() == 0


def test_near_duplicates_link_through_any_member_of_a_group(spark):
    """Made-up texts of 20 words, each with two longer copies that are similar to it but not to each other."""
    texts = []
    for i in range(40):
        base = " ".join(f"b{i}x{j}" for j in range(20))
        texts += [f"{base} {' '.join(f'{end}{i}x{j}' for j in range(3))}" for end in "pq"] + [base]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccardjoin.near_duplicates(df).collect()}
    assert got == {i: i - i % 3 for i in range(120)}


def test_near_duplicates_among_many_edited_copies_of_one_text(spark):
    """Made-up copies with words replaced here and there, on both sides of the least similarity."""
    rng, texts = np.random.default_rng(5), []
    for i in range(80):
        words = [f"b{j}" for j in range(150)]
        for k in rng.choice(150, size=i % 8, replace=False):
            words[k] = f"n{i}x{k}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(146)} for t in texts[7::8] + texts[6::8]]
    component = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    df = spark.createDataFrame(list(enumerate(texts[7::8] + texts[6::8])), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccardjoin.near_duplicates(df).collect()}
    assert got == dict(enumerate(component))
    assert len(set(component)) > 10


@pytest.mark.parametrize("bucket_rows", [2000, 1])
def test_repeated_windows_match_a_count_of_all(docs, rows, nothing, monkeypatch, bucket_rows):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", bucket_rows)
    k = repeats.WINDOW
    words = {i: WORD.findall(t or "") for i, t, *_ in rows}
    count = Counter(tuple(w[j : j + k]) for w in words.values() for j in range(len(w) - k + 1))
    want = {}
    for i, w in words.items():
        gone = {j + x for j in range(len(w) - k + 1) if count[tuple(w[j : j + k])] > 1 for x in range(k)}
        want[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(docs).collect()}
    assert got == want
    assert want[9][1] == 40 and want[20][1] == 80
    assert repeats.without_repeats(nothing).count() == 0


def test_repeated_windows_meet_across_the_parts_of_a_bucket(spark, monkeypatch):
    """Three copies of each of many made-up passages, in buckets of two parts that different tasks count."""
    monkeypatch.setattr(repeats, "BUCKET_ROWS", 2)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "50"}
    before = {name: spark.conf.get(name) for name in settings}
    texts = [" ".join(f"w{i}x{j}" for j in range(repeats.WINDOW)) for i in range(20)]
    df = spark.createDataFrame([(3 * i + c, t) for i, t in enumerate(texts) for c in range(3)], "doc_id long, text string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert repeats.without_repeats(df).where("n_removed < n_words").count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_windows_of_rows_with_null_and_repeated_ids(spark):
    """Made-up passages that stand in two rows each, of which one or both have no id of their own."""
    a, b, c, d = (" ".join(f"{x}{j}" for j in range(40)) for x in "abcd")
    texts = [(1, a), (None, f"{a} end"), (None, b), (None, f"start {b}"), (2, c), (2, f"{c} more words"), (3, d), (3, d), (3, "short"), (0, "none")]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id or -1, r.kept) for r in repeats.without_repeats(df).collect())
    assert got == sorted([(1, ""), (-1, "end"), (-1, ""), (-1, "start"), (2, ""), (2, "more words"), (3, ""), (3, ""), (3, "short"), (-1, "none")])


def test_personal_spans_match_plain_patterns():
    """Random strings of digits and marks, against one regular expression for each kind."""
    rng = random.Random(1)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(rng.choice("1234 56789.-+@a.b(0)") for _ in range(rng.randrange(60)))
        want = {("email", *m.span()) for m in email.finditer(text)}
        want |= {("phone", *m.span()) for m in phone.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15}
        want |= {("ip", *m.span()) for m in address.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))}
        assert {s[:3] for s in personal.personal_spans(text) if s[0] != "card"} == want
    zeros = "0" * 5000
    assert [s[:3] for s in personal.personal_spans(f"{zeros}.1.1.255")] == [("ip", 0, 5008)]
    assert personal.personal_spans(f"{zeros}256.1.1.1") == []


def test_personal_data_of_made_up_people(spark, nothing):
    """The names and numbers are invented for the test."""
    text = "é mail jo@mail.example or see https://x.example/jo. IBAN: GB00 1234 5678 card 4111 1111 1111 1111"
    df = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.personal] for r in personal.with_personal_data(df).collect()}
    assert found[1] == [
        ("email", "jo@mail.example"),
        ("url", "https://x.example/jo"),
        ("account", "GB00 1234 5678"),
        ("card", "4111 1111 1111 1111"),
    ]
    assert found[2] == [] and personal.with_personal_data(nothing).count() == 0


def test_token_files_round_trip(spark, docs, rows, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [(100, "It's 3.5, isn't it?\x1cYES <|endoftext|> İstanbul…"), (100, "Ein Öl."), (101, "BİTTİ. BİTTİ, Gİ. İ. iİ, Işık.")]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    tokenfiles.write_token_files(both, f"{scratch}/tokens", path)
    got = [tuple(r) for r in tokenfiles.read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()]
    plain, at, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted([(r[0], r[1]) for r in rows] + odd, key=lambda x: (x[0], (x[1] or "").encode())):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 2]
        want.append((i, at, len(ids), ids))
        at += len(ids)
    assert got == want
    sums = {r.start: r.ids_crc32 for r in tokenfiles.with_checksum(tokenfiles.read_token_files(spark, f"{scratch}/tokens")).collect()}
    assert sums == {s: zlib.crc32(np.array(ids, "<u4").tobytes()) for _, s, _, ids in want}


def test_mix_meets_its_targets(spark, docs, nothing):
    many = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', 1 + id % 50)").alias("text"), F.expr("element_at(array('a', 'b', null), int(id % 3) + 1)").alias("source")
    )
    taken = mixing.copies_to_take(many).toPandas()
    assert taken["copies"].between(0, 2).all()
    for _, own in taken.groupby("source", dropna=False):
        assert abs((own["copies"] * own["size"]).sum() - own["target"].iloc[0]) <= 100
    assert mixing.copies_to_take(many.repartition(7)).exceptAll(mixing.copies_to_take(many)).count() == 0
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == mixing.copies_to_take(docs).agg(F.sum("copies")).first()[0]
    assert mixing.mix(nothing).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [v.tolist() for v in rng.standard_normal((300, 16))]
    vectors += [vectors[0]] * 40 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = np.array(vectors[:340])
    got = neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=20).toPandas()
    for q in range(0, 340, 20):
        scores = usable @ usable[q]
        best = [i for i in np.lexsort((np.arange(340), -scores.round(9))) if i != q][:20]
        assert got[got["query_id"] == q].sort_values("rank")["vec_id"].tolist() == best


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_clustered_queries_visit_few_slices(spark):
    """Vectors around 40 centres: the bounds leave out most slices, and lose nothing."""
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((40, 24))[rng.integers(0, 40, 20_000)] + 0.02 * rng.standard_normal((20_000, 24))
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(20_000), "embedding": vectors.tolist()}), "vec_id long, embedding array<double>")
    visited = []
    visit = neighbours._slices_to_visit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(neighbours, "_slices_to_visit", lambda *a: visited.append(visit(*a)) or visited[0])
        got = neighbours.nearest(df, F.col("vec_id") % 1000 == 0, k=20).toPandas()
    for q in range(0, 20_000, 1000):
        best = [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]
        assert got[got["query_id"] == q].sort_values("rank")["vec_id"].tolist() == best
    assert visited[0].count() < 20 * neighbours.LEAST_SLICES / 3
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_of_a_large_table_with_unequal_norms(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((40_000, 16)) * rng.choice([1, 30], (40_000, 1), p=[0.99, 0.01])
    df = spark.createDataFrame(pd.DataFrame({"vec_id": range(40_000), "embedding": vectors.tolist()}), "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, F.col("vec_id") % 4000 == 0, k=20).toPandas()
    for q in range(0, 40_000, 4000):
        best = [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]
        assert got[got["query_id"] == q].sort_values("rank")["vec_id"].tolist() == best


def test_language_models_tell_languages_apart(spark, nothing):
    """Two invented languages of different letters in common order."""
    rng = random.Random(3)
    words = {"xx": ["tala", "mira", "sola", "lima"], "yy": ["tarak", "mirok", "skolk", "krim"]}
    data = [(" ".join(rng.choice(words[x]) for _ in range(30)), x) for x in ("xx", "yy") for _ in range(60)]
    model = langid.train(spark.createDataFrame(data[::2], "text string, lang string"))
    odd = [("42 !", "und"), (None, "und")]
    df = spark.createDataFrame(data[1::2] + odd, "text string, lang string").select("lang", langid.language_of(model, F.col("text")).alias("l"))
    got = df.select("lang", "l.*").toPandas()
    assert (got["lang"] == got["lang_pred"]).all() and got["score"].between(0, 1).all()
    assert got["rejected"].tolist() == [False] * 60 + [True] * 2
    assert langid.train(nothing) is None


def test_rare_languages_have_their_own_limit(spark):
    """Two invented languages; the rare one has letters in random order, which are harder to predict."""
    rng = random.Random(6)
    data = [(" ".join(rng.choice(["tala", "mira", "sola", "lima"]) for _ in range(20)), "xx") for _ in range(3000)]
    data += [("".join(rng.choice("bcdfghjkpq") for _ in range(2000)), "yy") for _ in range(8)]
    df = spark.createDataFrame(data, "text string, lang string")
    model = langid.train(df)
    got = df.where("lang = 'yy'").select(langid.language_of(model, F.col("text")).alias("l")).select("l.*").toPandas()
    assert (got["lang_pred"] == "yy").all() and not got["rejected"].any()


def test_a_model_of_many_languages_holds_the_strings_of_each_only(spark):
    """A hundred invented languages of three words each."""
    rng = random.Random(8)
    words = [["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3)] for _ in range(100)]
    data = [(" ".join(rng.choices(own, k=30)), f"l{i:02}") for i, own in enumerate(words) for _ in range(4)]
    df = spark.createDataFrame(data, "text string, lang string")
    model = langid.train(df)
    got = df.select("lang", langid.language_of(model, F.col("text"))["lang_pred"].alias("pred")).toPandas()
    assert (got["lang"] == got["pred"]).all()
    assert sum(len(level.keys) for levels in model.levels for level in levels) < 100 * 4 * 40


def test_the_driver_takes_the_strings_of_few_languages_at_once(spark, monkeypatch):
    df = spark.createDataFrame([(f"{a}b{a} c{a}", a * 2) for a in "xyz"], "text string, lang string")
    taken, whole = [], type(df).toPandas
    monkeypatch.setattr(type(df), "toPandas", lambda self: taken.append(whole(self)) or taken[-1])
    monkeypatch.setattr(langid, "STRINGS_AT_ONCE", 1)
    assert langid.train(df).languages == ["xx", "yy", "zz"]
    assert [set(rows["lang"]) for rows in taken] == [{"xx"}, {"yy"}, {"zz"}]


def test_rare_strings_left_out_still_shape_the_smoothing(spark):
    """After each context, probabilities add up to one, and no string is too rare for the model."""
    rng = random.Random(9)
    df = spark.createDataFrame([("".join(rng.choices("aaaabbcd ", k=500)), "xx")], "text string, lang string")
    letters = np.unique(langid.packed_strings(["abcd "])[0] & np.uint64(0xFFFF))
    levels = langid.train(df).levels[0]
    context = langid.packed_strings(["aab"])[0][2] << np.uint64(16)
    assert np.exp(langid._log_probabilities(levels, context | letters)).sum() == pytest.approx(1, abs=0.01)
    for most in (900, 9_000_000):
        counts = spark.createDataFrame([("xx", i, n) for i, n in enumerate([1, 1, 1, 2, most])], "lang string, string long, n long")
        found = langid._statistics(counts).where("length = 4").collect()
        assert sorted(r.n for r in found) == [1, 1, 1, 2, most] and {r.discount for r in found} == {0.6}


def test_rejection_limits_come_from_all_training_texts(spark):
    """One odd text in a hundred made-up ones, among thousands, sets the limit of its language."""
    scored = [("xx", "xx", 2.0 + (i % 3 - 1) * 0.01 + (i % 100 == 7), 400) for i in range(5000)] + [("xx", "yy", 9.0, 400)]
    df = spark.createDataFrame(scored, "lang string, lang_pred string, entropy double, length long")
    own = np.array([e for _, pred, e, _ in scored if pred == "xx"])
    spread = max(np.abs(own - 2.0).mean(), langid.LEAST_SPREAD)
    most = 2 * np.quantile((own - 2.0) / (spread + 1.5 / 20), 0.999)
    assert langid._expected(df, ["xx", "zz"]) == pytest.approx(np.array([(2.0, spread, most), (2.0, 0.02, 6.0)]), rel=0.02)


def test_importance_sample_prefers_the_target(spark):
    data = [(i, ("good fine words here " if i % 2 else "bad spam spam junk ") * 20) for i in range(200)] + [(200, None)]
    df = spark.createDataFrame(data, "doc_id long, text string")
    target = df.where("doc_id % 4 = 1").select("doc_id")
    got = sampling.importance_sample(df, target, 0.5).toPandas()
    assert got["sampled"].sum() == 100 and (got[got["sampled"]]["doc_id"] % 2 == 1).mean() > 0.95


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", licences.NOTICES["GPL-3.0"])]
    files += [("a/b/c/y.py", None), ("z.py", "the licence of a driver"), ("a/n.py", "x\nLicensed under the Apache License, Version 2.0."), (None, "")]
    got = {r.path: (r.licence, r.found_in) for r in licences.licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/x.py": ("MIT", "a/LICENSE"),
        "a/b/c/COPYING": ("GPL-3.0", "a/b/c/COPYING"),
        "a/b/c/y.py": ("GPL-3.0", "a/b/c/COPYING"),
        "z.py": (None, None),
        "a/n.py": ("Apache-2.0", "a/n.py"),
        None: (None, None),
    }


def test_licence_texts_and_headers_are_recognised(spark):
    """Standard texts with a made-up copyright line, and headers as wrapped comments above code."""
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    texts = {f[:-4]: open(os.path.join(folder, f)).read() for f in os.listdir(folder)}
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 Jane Roe\n\n{text}") for name, text in texts.items()]
    files += [(f"{name}/x.py", "\n".join(f"# {line}" for line in text.splitlines()) + "\n\nimport os\nprint(os.name)\n" * 50) for name, text in licences.HEADERS.items()]
    got = {r.path: (r.licence, r.found_in) for r in licences.licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {path: (path.split("/")[0], path) for path, _ in files}


def test_related_licences_are_told_apart(spark):
    """Wrapped headers, a made-up proprietary licence file, and statements that a licence does not apply."""
    gpl = open(os.path.join(os.path.dirname(licences.__file__), "licence_texts", "GPL-3.0.txt")).read()
    affero = gpl.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    files = {
        "x/COPYING": (affero, "AGPL-3.0", "x/COPYING"),
        "x/line.c": ("/* Licensed under the GNU Lesser General Public License, version 2.1 */", "LGPL-2.1", "x/line.c"),
        "no.py": ("# This file is not released under the MIT License", None, None),
        "yes.py": ("# No longer licensed under GPL 2.0.\n# Released under the MIT License", "MIT", "yes.py"),
        "a/LICENSE": ("Released under the MIT License", "MIT", "a/LICENSE"),
        "a/x.py": (None, "MIT", "a/LICENSE"),
        "a/b/LICENSE": ("All rights reserved. Ask Jane Roe before any use.", None, "a/b/LICENSE"),
        "a/b/c/x.py": ("code", None, "a/b/LICENSE"),
        "a/d/NOTICE": ("With thanks to Jane Roe.", "MIT", "a/LICENSE"),
        "a/d/x.py": ("code", "MIT", "a/LICENSE"),
    }
    df = spark.createDataFrame([(path, text) for path, (text, *_) in files.items()], "path string, text string")
    got = {r.path: (r.licence, r.found_in) for r in licences.licences(df).collect()}
    assert got == {path: tuple(want) for path, (_, *want) in files.items()}
    assert licences.licences(df.limit(0)).count() == 0


def test_a_licence_line_matches_alike_in_a_large_corpus(spark):
    """Made-up authors, each with a line of their own."""
    files = [(str(i), f"Released under the MIT License by Jane Roe{i}") for i in range(3000)]
    found = [licences.licences(spark.createDataFrame(f, "path string, text string")).where("path = '0'").first() for f in (files[:1], files)]
    assert found[0].licence == found[1].licence == "MIT" and abs(found[0].cosine - found[1].cosine) < 1e-9


def test_benchmark_items_are_found_reworded(spark, docs, rows, nothing):
    item = " ".join(rows[12][1].split()[:30])
    reworded = item.split()
    reworded[4] = reworded[17] = "other"
    leak = spark.createDataFrame([(500, f"{rows[13][1]} {' '.join(reworded)} {rows[14][1]}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, " "), (4, "quite another question . and its answer")], "item_id long, text string")
    got = decontamination.benchmark_matches(docs.select("doc_id", "text").union(leak), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(12, 1), (500, 1)}
    assert decontamination.benchmark_matches(nothing, benchmark).count() == 0


def test_benchmark_items_of_any_length_are_found(spark, monkeypatch):
    """Items of 20 to 5000 made-up words inside longer documents, word for word and with every ninth word changed."""
    monkeypatch.setattr(decontamination, "CHARACTERS", 20_000)
    rng = random.Random(8)

    def text(n: int) -> list[str]:
        return [rng.choice("abcdefgh") * 2 + str(int(rng.paretovariate(0.4)) % 3000) for _ in range(n)]

    items = {i: text(n) for i, n in enumerate([20, 60, 65, 200, 600, 1000, 2000, 5000])}
    docs = [(i, " ".join(text(300) + item + text(300))) for i, item in items.items()]
    docs += [(100 + i, " ".join(text(70) + ["other" if j % 9 == 4 else w for j, w in enumerate(item)] + text(500))) for i, item in items.items()]
    docs += [(200 + i, " ".join(text(3000))) for i in range(8)]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    got = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i + x, i) for i in items for x in (0, 100)}


def test_texts_without_a_word_of_any_item_are_searched(spark):
    """Made-up texts: whole batches share no word with the benchmark."""
    docs = spark.range(50, numPartitions=5).selectExpr("id AS doc_id", "concat('unrelated words ', id) AS text")
    item = " ".join(f"question{i}" for i in range(30))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    leak = spark.createDataFrame([(99, f"before {item} after")], "doc_id long, text string")
    got = decontamination.benchmark_matches(docs.union(leak), benchmark)
    assert [(r.doc_id, r.item_id) for r in got.collect()] == [(99, 7)]


def test_latent_directions_come_from_all_documents(spark):
    """They are the eigenvectors of all weighted passages of 5000 made-up texts, not of some of them."""
    rng = random.Random(4)
    words = [f"w{i}" for i in range(6)]
    texts = [" ".join(rng.choices(words, [i % 7 + 1, 1, 2, 3, i % 3 + 1, 1], k=12)) for i in range(5000)]
    items = [" ".join(words)]
    space = decontamination._fit(spark.createDataFrame([(t,) for t in texts], "text string"), items)
    codes = [decontamination.words_of(pa.array([w]), lower=True).codes[0] for w in words]
    place = dict(zip(words, np.searchsorted(space.terms, codes).tolist(), strict=True))

    def product(some: list[str]) -> np.ndarray:
        passages = np.zeros((len(some), len(words)))
        for row, text in zip(passages, some, strict=True):
            for w in text.split():
                row[place[w]] += space.weights[place[w]]
        return passages.T @ passages

    whole = product(items) + product(texts) * decontamination.WEIGHT_OF_TEXTS / len(texts)
    turned = space.axes.T @ whole @ space.axes
    assert np.abs(turned - np.diag(np.diag(turned))).max() < 1e-4 * turned.max()
