"""Corpus operators against brute force, exact round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import good_quality, one_of_each_group, run, weighted_sources
from salesmart.llm import neighbour_graph
from salesmart.llm.language_id import codewords, fit_languages, identify_languages
from salesmart.llm.license_scan import NOTICES, SPELLED, NoticeIndex, read_notices, scan_licenses
from salesmart.llm.mixing import BLOCK_WORDS, mix_sources, sainte_lague
from salesmart.llm.near_duplicates import near_duplicate_groups, sketch
from salesmart.llm.neighbour_graph import nearest_neighbours
from salesmart.llm.pieces import Segmenter, decode_pieces, encode_texts, read_vocabulary
from salesmart.llm.quality_rules import apply_quality_rules
from salesmart.llm.sharding import permute, shard_documents
from salesmart.llm.toxicity import fit_toxicity, score_toxicity
from salesmart.llm.url_filters import filter_captures, validity_intervals
from salesmart.sources.scratch import keep_latest

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"
ODD_TEXTS = [None, "", " \t\n ", "?!", "word", "x" * 5000, "a b c a b c a b c", "ＡＢ é\u00a0ß \U0001f600 \x00 ▁ end", "two\n\ntwo\ntwo"]


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two made-up languages, odd texts, exact and near copies; ``kept`` clashes with a result column."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lang, syllables = (("aa", ["ba", "ko", "lu", "mi"]), ("zz", ["sch", "ung", "ver", "ent"]))[i % 2]
        rows.append((i, prose(rng, syllables, rng.randint(5, 120)), lang, None if i % 11 == 0 else f"s{i % 4}", "x"))
    rows += [(300 + i, text, None, "odd", None) for i, text in enumerate(ODD_TEXTS)]
    for i in range(40):
        words = rows[2 * i][1].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        rows.append((400 + i, " ".join(words), "aa", "s1", None))
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 20):
        code = codewords(n)
        assert all((a != b).sum() >= max(1, code.shape[1] // 4) for a, b in itertools.combinations(code, 2))


def test_languages_of_held_out_texts(docs, empty):
    model = fit_languages(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    asked = [r for r in found.values() if r.doc_id < 300 and r.doc_id % 3 == 1]
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in asked)
    assert {found[i].lang_pred for i in range(300, 304)} == {"und"}
    assert identify_languages(docs, fit_languages(empty)).select("lang_pred").distinct().collect()[0][0] == "und"


def test_a_filter_on_the_language_predicts_each_text_once(docs):
    found = identify_languages(docs, fit_languages(docs)).where("lang_pred != 'und' and not ambiguous")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(docs, empty):
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        n = _measures(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0]) and not (r.kept and r.base_failed)
    assert apply_quality_rules(empty).count() == 0


def test_quality_limits_follow_the_group(spark):
    """Made-up prose without symbols, and made-up code of which half is full of them."""
    rng = random.Random(6)
    rows = []
    for i in range(500):
        words = prose(rng, [a + b for a in "bklmtrsdnp" for b in "aeiou"], 80).split()
        if i % 2:
            words = ["##" + w if k % 8 < i % 4 else w for k, w in enumerate(words)]
        elif i % 50 == 0:
            words = ["#" + w if k % 3 == 0 else w for k, w in enumerate(words)]
        elif i % 50 == 2:
            words[5] += "#"
        rows.append((i, " ".join(words), "aa", "code" if i % 2 else "prose"))
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    shares = [r.symbol_share for r in found if r.doc_id % 50 == 0]
    assert 0.05 < min(shares) and max(shares) < 0.1
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == set(range(0, 500, 50))


def _shingles(text, n):
    words = [w.decode("utf-8", "replace") for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, empty):
    texts = {r.doc_id: _shingles(r.text, 2) for r in docs.collect()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(texts[a] & texts[b])
        if both and 100 * both >= 80 * len(texts[a] | texts[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, words=2).collect()}
    assert found == {i: (len(texts[i]), group[i], group[i] == i) for i in texts}
    assert len(set(group.values())) < len(group)
    assert near_duplicate_groups(empty).count() == 0


def test_sketch_fills_every_coordinate_and_estimates_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 1200).astype(np.uint64)
    assert (sketch(values[:1]) != np.uint64(2**64 - 1)).all()
    agreed = (sketch(values[:1000]) == sketch(values[200:])).mean()
    assert abs(agreed - 800 / 1200) < 0.12


def test_entries_block_only_while_listed(spark):
    entries = [("spam", "Bad.org", True, 10), ("spam", "bad.org", False, 20), ("spam", "bad.org", True, 30), ("spam", None, True, 1)]
    entries = spark.createDataFrame(entries, "list string, domain string, listed boolean, since int")
    assert sorted(tuple(r)[2:] for r in validity_intervals(entries).collect()) == [(10, 20), (30, None)]
    pages = [(t, "http://a.bad.org/x", t) for t in (9, 10, 19, 20, 30, 99)] + [(100, "http://notbad.org/", 15), (101, None, 15), (102, "::", None)]
    pages = spark.createDataFrame(pages, "page_id int, url string, fetched_at int")
    assert sorted(r.page_id for r in filter_captures(pages, entries).where("blocked").collect()) == [10, 19, 30, 99]


def test_hosts_of_urls_with_unusual_characters(spark):
    """Made-up URLs that strict parsers refuse, though browsers open them."""
    blocked = [
        "http://foo_bar.bad.org/x", "http://bad.org/a|b", "http://bad.org/a b", "HTTPS://me:pw@Bad.org:8080?q=http://good.org/",
        "//bad.org#x", "http://bad.org.", "http://me@good.org@bad.org/",
    ]
    passed = ["http://good.org/@bad.org", "http://good.org?//bad.org/", "bad.org", "http:///bad.org", "http://[::1]:80/", ""]
    entries = spark.createDataFrame([("spam", "bad.org", True, 1)], "list string, domain string, listed boolean, since int")
    pages = spark.createDataFrame([(i, url, 5) for i, url in enumerate(blocked + passed)], "page_id int, url string, fetched_at int")
    found = {r.page_id: r for r in filter_captures(pages, entries).collect()}
    assert [found[i].blocked for i in range(len(pages.collect()))] == [True] * len(blocked) + [False] * len(passed)
    assert found[0].host == "foo_bar.bad.org" and found[len(blocked) + 3].host is None and found[len(blocked) + 4].host == "[::1]"


def test_entries_with_many_labels_block(spark):
    deep = ".".join("abcdefghijklmnop") + ".org"
    entries = spark.createDataFrame([("spam", deep, True, 1)], "list string, domain string, listed boolean, since int")
    pages = spark.createDataFrame([(1, f"http://www.{deep}/", 5), (2, "http://p.org/", 5)], "page_id int, url string, fetched_at int")
    assert [r.blocked for r in filter_captures(pages, entries).orderBy("page_id").collect()] == [True, False]


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 8)).round(3)
    vectors[700:900] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1600, [0.0] * 8), (1700, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query in range(0, 1500, 100):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        best = np.lexsort((np.arange(1500), away))[:10]
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, away[own.vec_id]) and list(own["rank"]) == list(range(1, 11))
        hits += len(set(best) & set(own.vec_id))
    assert set(found.query_id) == set(range(0, 1500, 100)) and hits >= 0.9 * 150
    assert nearest_neighbours(table.where("vec_id < 2"), F.col("vec_id") == 0).count() == 1
    assert nearest_neighbours(table.where("vec_id < 0"), F.col("vec_id") == 0).count() == 0


def test_search_keeps_only_the_latest_of_its_steps(spark, monkeypatch):
    left = []

    def count_steps(session, label):
        keep_latest(session, label)
        folders = os.listdir(f"{root}/salesmart-scratch")
        left.append(len({f for f in folders if f.rsplit("-", 1)[0] == label} - before))

    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = set(os.listdir(f"{root}/salesmart-scratch")) if os.path.isdir(f"{root}/salesmart-scratch") else set()
    monkeypatch.setattr(neighbour_graph, "keep_latest", count_steps)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((600, 8)))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    assert nearest_neighbours(table, F.col("vec_id") % 100 == 0).count() == 60
    assert len(left) > 2 and set(left) == {1}


def test_lone_vectors_other_lengths_and_repeated_ids(spark):
    """A far vector that is last on every line still gets its neighbours."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((385, 8))
    vectors[100] = 1000.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, [2000.0] * 8), (400, [1.0, 2.0]), (500, [])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 100 == 0)
    counts = {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == {0: 10, 100: 10, 200: 10, 300: 10}
    away = np.sqrt(((vectors - vectors[100]) ** 2).sum(axis=1))
    away[100] = np.inf
    own = found.where("query_id = 100").orderBy("rank").toPandas()
    assert np.allclose(own.score, away[own.vec_id]) and len(set(np.argsort(away)[:10]) & set(own.vec_id)) >= 9


def test_license_notices_with_changes(spark):
    texts = [
        "Some words. Licensed under CC BY-NC 4.0.\nMore",
        "x this work is licensed under a GNU general public license version 3 y",
        "all rights were reserved", None, "",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word, r.last_word) for r in found) == [(0, "cc-by-nc-4.0", 2, 8), (1, "gpl-3.0", 1, 12)]


def test_license_texts_and_file_headers(spark):
    """License texts with made-up holders, as projects carry them."""
    by_license = dict(read_notices())
    mit = by_license["mit"].replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE CONSORTIUM")
    rows = [(0, "Copyright 2020 Ann Example\n" + mit), (1, "/*\n * " + by_license["bsd-3-clause"].replace("\n", "\n * "))]
    rows += [(2 + i, text) for i, (name, text) in enumerate(read_notices()) if len(text.split()) > 20]
    expected = ["mit", "bsd-3-clause"] + [name for name, text in read_notices() if len(text.split()) > 20]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.license for r in found] == expected and all(r.coverage > 0.9 for r in found)
    own = scan_licenses(spark.createDataFrame([(0, "you may do as you please")], "doc_id int, text string"), [("own", "You may do as you please.")])
    assert [r.license for r in own.collect()] == ["own"]


def test_notices_with_one_changed_word():
    index = NoticeIndex(read_notices(), 0.8)
    assert [m[0] for m in index.find("Released under an MIT License")] == ["mit"]
    assert index.find("Released under the Example License") == []
    for name, text in NOTICES.items():
        words = re.findall(r"\w+", text)
        for i, word in enumerate(words if len(words) >= 5 else []):
            found = [m[0] for m in index.find(" ".join([*words[:i], "changed", *words[i + 1 :]]))]
            if word.isdigit() or word.lower() in name.split("-") or word.lower() == SPELLED.get(re.sub(r"-[\d.]+$", "", name)):
                assert name not in found
            elif word not in ("Lesser", "Affero"):
                assert found == [name]


@pytest.mark.parametrize(
    "text, license",
    [
        ("Licensed under CC BY 3.0.", "cc-by"),
        ("Licensed under CC BY-NC-SA 2.5.", "cc-by-nc-sa"),
        ("This work is licensed under the GNU General Public License, version 1.", "gpl"),
        ("This work is licensed under the GNU Lesser General Public License.", "lgpl"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.", "lgpl"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "lgpl-2.1"),
        ("This work is licensed under the Mozilla Public License, version 1.1.", "mpl"),
        ("This work is licensed under the Eclipse Public License, version 2.0.", None),
        ("Licensed under the Apache License, Version 1.1.", "apache"),
    ],
)
def test_names_and_versions_of_licenses_must_match(text, license):
    assert [m[0] for m in NoticeIndex(read_notices(), 0.8).find(f"Some page. {text} More words")] == [license] * (license is not None)


def common_words(a, b):
    """Length of the longest common subsequence by the plain table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row
        row = [0]
        for j, y in enumerate(b):
            row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
    return row[-1]


def test_notices_equal_plain_alignment_with_every_notice():
    """Changed notices among made-up words, compared with the table of every notice."""
    rng = random.Random(8)
    index = NoticeIndex(NOTICES.items(), 0.8)
    for _ in range(400):
        words = re.findall(r"\w+", NOTICES[rng.choice(sorted(NOTICES))].lower())
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = rng.choice([[], ["other"], ["lesser"], ["3"]])
        codes = [index.ids.get(w, 0) for w in words]
        fits = []
        for notice in index.notices:
            n = common_words(notice.codes, codes)
            if n >= notice.needed and notice.names(codes):
                fits.append((-n, -n / len(notice.codes), notice.license))
        assert [m[0] for m in index.find(" ".join(["ba ko", *words, "lu mi"]))] == [f[2] for f in sorted(fits)[:1]], words


def test_apportionment_equals_seat_by_seat(spark):
    votes = [53.0, 24.5, 23.0, 1.2, 0.3, 700.0]
    won = [0] * len(votes)
    for _ in range(101):
        won[max(range(len(votes)), key=lambda i: votes[i] / (2 * won[i] + 1))] += 1
    parties = spark.createDataFrame(list(enumerate(votes)), "party int, votes double")
    found = sainte_lague(parties, "votes", F.lit(101), [], "seats")
    assert [r.seats for r in found.orderBy("party").collect()] == won


def test_mix_meets_targets(docs, empty):
    rows = mix_sources(docs).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    assert abs(rows.taken.sum() - rows["size"].sum()) <= BLOCK_WORDS * 6
    source = {r.doc_id: r.source for r in docs.collect()}
    for _, own in rows.groupby(rows.doc_id.map(source), dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= BLOCK_WORDS
        assert own.target.iloc[0] <= 3 * own["size"].sum() + 1e-6
    assert mix_sources(docs).toPandas().sort_values("doc_id").taken.tolist() == rows.sort_values("doc_id").taken.tolist()
    assert mix_sources(empty).count() == 0


def test_disguised_insults_are_found(spark):
    """Made-up texts with mild insults; the disguised spellings are written for this test."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = prose(rng, ["the", "di", "io", "st", "ap", "an", "or"], 30).split()
        if i % 5 == 0:
            words[3], words[9], words[15] = "stupid", "idiot", "ass"
        rows.append((i, " ".join(words), i % 5 == 0))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic boolean")
    model = fit_toxicity(table, table.where("doc_id < 500"), F.col("toxic"))
    hidden = [(0, "an or 1d10t the"), (1, "an s t u p i d or"), (2, "you stuuupid!!"), (3, "the an or 10 20"), (4, None), (5, "")]
    scored = score_toxicity(spark.createDataFrame(hidden, "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.predicted for r in scored] == [1, 1, 1, 0, 0, 0]
    hidden = [
        "an ssttuuppiidd or", "the " + "s" * 20 + "tup" + "i" * 30 + "d an", "an @$$ or", "an a$$ or", "such a s t u p i d idea", "y o u i d i o t",
        "the a s s or", "455 or $4.55", "such a t a n d i o", "the an " + "0a" * 100_000,
    ]
    scored = score_toxicity(spark.createDataFrame(list(enumerate(hidden)), "doc_id int, text string"), model).orderBy("doc_id").collect()
    assert [r.predicted for r in scored] == [1] * 7 + [0] * 3
    held = score_toxicity(table.where("doc_id >= 500"), model)
    assert held.where(F.col("predicted").cast("boolean") != F.col("toxic")).count() == 0


def test_permutation_is_one_to_one_and_reversible():
    for n in (1, 2, 5, 1000, 4097):
        places = permute(np.arange(n), n, seed=9)
        assert sorted(places) == list(range(n)) and (permute(places, n, 9, inverse=True) == np.arange(n)).all()


def test_shards_are_even_and_gapless(docs, empty):
    rows = shard_documents(docs, 7).toPandas()
    sizes = rows.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    assert shard_documents(empty, 7).count() == 0


def test_pieces_round_trip_and_best_score(docs):
    vocabulary = read_vocabulary()
    rows = decode_pieces(encode_texts(docs, vocabulary), vocabulary).collect()
    assert all(r.decoded == (r.text and r.text.replace("▁", " ")) for r in rows)
    segmenter, known = Segmenter(vocabulary), {vocabulary.pieces[i]: vocabulary.scores[i] for i in vocabulary.normal}
    for word in ("▁the", "▁reading", "▁unter", "▁▁x", "▁a日b"):
        best = [0.0] + [-1e18] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                score = known.get(word[start:end], segmenter.unknown if end - start == 1 else -1e18)
                best[end] = max(best[end], best[start] + score)
        pieces = [vocabulary.pieces[i] for i in segmenter.best_pieces(word)]
        whole = [p for p in pieces if p in known]
        unknown = len(word) - sum(map(len, whole))
        assert sum(known[p] for p in whole) + unknown * segmenter.unknown == pytest.approx(best[-1])


def test_pipeline_takes_each_document_once_and_runs_on_odd_tables(docs, tmp_path):
    table = docs.select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars"))
    twice = table.union(table.where("doc_id % 3 = 0"))
    left = one_of_each_group(docs.sparkSession, twice, "").cache()
    expected = {r.doc_id for r in near_duplicate_groups(table).where("kept").collect()}
    assert sorted(r.doc_id for r in left.collect()) == sorted(expected) and left.columns == table.columns
    mixed = weighted_sources(docs.sparkSession, left, "").groupBy("doc_id").count()
    assert mixed.agg(F.max("count")).first()[0] <= 3
    for name, rows in (("some", twice), ("none", table.where("false"))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = run(docs.sparkSession, f"{tmp_path}/{name}")
        assert {"doc_id", "piece_ids"} <= set(found.columns) and (found.count() > 0) == (name == "some")


def test_pipeline_leaves_only_the_results_of_its_stages(docs, tmp_path):
    spark = docs.sparkSession
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/salesmart-scratch".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    table = docs.select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars")).where("doc_id % 5 = 0")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    run(spark, str(tmp_path))
    left = set(os.listdir(folder)) - before
    assert len(left) == 5 and all(name.startswith("stage-") for name in left)


def test_quality_stage_keeps_good_rows_and_stores_no_texts(docs):
    spark = docs.sparkSession
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/salesmart-scratch".removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    table = docs.select("doc_id", "text", "lang", "source", F.length("text").alias("n_chars"))
    # Made-up rows that repeat ids, with the same text or another one, or lack an id.
    other = table.where("doc_id < 60").withColumn("text", F.lit("too short"))
    table = table.union(table.where("doc_id % 3 = 0")).union(other).union(table.where("doc_id = 7").withColumn("doc_id", F.lit(None)))
    found = good_quality(spark, table, "")
    stored = [spark.read.parquet(f"{folder}/{name}").columns for name in set(os.listdir(folder)) - before]
    assert stored and all("text" not in columns for columns in stored)
    expected = apply_quality_rules(table).where("kept").select(*table.columns)
    order = lambda rows: sorted(map(tuple, rows.collect()), key=repr)
    assert order(found) == order(expected) and found.count() > 0
