import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stationflow.llm import decontaminate, language, mixing, sharding
from stationflow.llm.batches import words
from stationflow.llm.decontaminate import contaminated

_LETTERS = {"aa": "abcde", "bb": "vwxyz", "cc": "klmno"}


def _text(luck, letters, n):
    return " ".join("".join(luck.choice(letters) for _ in range(luck.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts in three made-up languages, with rows that lack something."""
    luck = random.Random(2)
    rows = [(i, _text(luck, _LETTERS[k], luck.randint(5, 80)), k) for i, k in enumerate(list(_LETTERS) * 60)]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "123 !!", "bb"), (1003, rows[0][1], None), (1004, _text(luck, "klmno", 30_000), None)]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")


def test_languages_of_texts_not_learned_from(documents):
    network = language.fit(documents, trusted=documents["doc_id"] % 5 != 1)
    got = {r.doc_id: r for r in language.predict(documents, network).collect()}
    assert [got[i].lang_pred for i in (1000, 1001, 1002, 1003, 1004)] == ["und", "und", "und", "aa", "cc"]
    wanted = {r.doc_id: r.lang for r in documents.filter("doc_id < 1000 and doc_id % 5 = 1").collect()}
    assert np.mean([got[i].lang_pred == k for i, k in wanted.items()]) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())


def test_documents_without_a_language_go_and_others_keep_their_columns(spark, documents):
    kept = corpus_pipeline.identify_language(spark, documents, "")
    assert kept.schema == documents.schema
    assert {r.score for r in kept.collect()} == {"x"}
    ids = {r.doc_id for r in kept.collect()}
    assert not ids & {1000, 1001, 1002} and {1003, 1004} <= ids


def test_no_labels_no_language(documents):
    assert language.fit(documents.filter("lang is null")) is None
    assert {r.lang_pred for r in language.predict(documents, None).collect()} == {"und"}


def test_shards_are_even_and_numbered_without_gaps(spark):
    luck = random.Random(4)
    rows = [(i, "x" * luck.randint(0, 400) + f" {i}") for i in range(3000)]
    rows += [(5000 + i, "the same text in a third of all rows") for i in range(1500)] + [(1, None), (1, None)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, shard string")
    got = sharding.shard_documents(docs, shards=5).toPandas()
    assert len(got) == len(rows)
    for column in (got.groupby("shard")["size"].sum(), got.groupby("shard").size()):
        assert column.max() <= 1.03 * column.min()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    few = got[got["text"] != "the same text in a third of all rows"]
    assert (few.fillna("").groupby("text")["shard"].nunique() == 1).all()
    assert sharding.shard_documents(docs.limit(0), shards=5).count() == 0


def test_rates_bring_domains_to_their_targets(spark, documents):
    labels = documents.selectExpr("doc_id", "lang as domain")
    got = mixing.mix(documents, labels, {"aa": 0.5, "bb": 0.25, "cc": 0.25}).toPandas()
    assert len(got) == documents.count() and (got["rate"] >= 0).all()
    tokens = {k: sum(r.n_tokens * r.rate * r.membership[k] for r in got.itertuples()) for k in _LETTERS}
    total = sum(tokens.values())
    assert tokens["aa"] / total == pytest.approx(0.5, abs=0.02)
    assert tokens["bb"] / total == pytest.approx(0.25, abs=0.02)
    without = mixing.mix(documents, labels.filter("domain is null"), {"aa": 1.0})
    assert {r.rate for r in without.collect()} == {1.0}


def test_benchmark_items_are_found_in_documents(spark):
    luck = random.Random(5)
    words = ["".join(luck.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(4000)]
    passage = lambda n: " ".join(luck.choice(words) for _ in range(n))
    items = [(i, f"{passage(25)}. {passage(4)}.") for i in range(20)]
    rows = [(i, passage(300)) for i in range(150)]
    changed = items[1][1].split()
    for k in range(0, 24, 4):
        changed[k] = "reworded"
    rows += [(500, f"{passage(90)} {items[0][1]} {passage(50)}"), (501, f"{passage(30)} {' '.join(changed)} {passage(70)}"),
             (502, items[2][1].upper()), (503, " ".join(items[3][1].split()[:12])), (504, None), (505, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert got == {(500, 0), (501, 1), (502, 2)}
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(docs.limit(0), benchmark).count() == 0


def test_a_small_benchmark_is_searched_once_however_its_rows_are_dealt(spark, monkeypatch):
    frame, fit, fitted = type(spark.range(0)), decontaminate._latent_space, []
    dealt = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda self, n, *by: dealt(self, 7, *by))
    monkeypatch.setattr(decontaminate, "_latent_space", lambda *given: fitted.append(1) or fit(*given))
    items = [(i, f"word{i} second{i} third{i} fourth{i}") for i in range(20)]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items], "doc_id long, text string")
    got = contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(20)}
    assert len(fitted) == 1


def _vocabulary(luck, n):
    return ["".join(luck.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]


def test_an_item_in_a_third_of_all_documents_is_found(spark):
    luck = random.Random(6)
    words = _vocabulary(luck, 2000)
    passage = lambda n: " ".join(luck.choice(words) for _ in range(n))
    item = f"{passage(25)}. {passage(4)}."
    rows = [(i, f"{passage(20)} {item} {passage(20)}" if i % 3 == 0 else passage(70)) for i in range(90)]
    got = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == list(range(0, 90, 3))


def test_long_items_and_paraphrases_without_the_rare_words_are_found(spark):
    luck = random.Random(7)
    often, rare = _vocabulary(luck, 150), _vocabulary(luck, 3000)
    passage = lambda n: " ".join(luck.choice(often if k % 5 < 3 else rare) for k in range(n))
    long_item = passage(400)
    answer = " ".join(often[:3])
    question = passage(40).split()
    reworded = ["other" if w in rare else w for w in question]
    items = [(1, long_item), (2, f"{' '.join(question)}. {answer}.")]
    rows = [(i, passage(200)) for i in range(200)]
    rows += [(500, f"{passage(50)} {long_item} {passage(50)}"), (501, f"{passage(50)} {' '.join(reworded)}. {answer}. {passage(50)}")]
    got = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(500, 1), (501, 2)}


def test_scarce_domains_are_repeated_and_abundant_ones_kept(spark, tmp_path):
    luck = random.Random(8)
    kinds = ["good"] * 1500 + ["plain"] * 20 + ["toxic"] * 10
    letters = {"good": "abcde", "plain": "vwxyz", "toxic": "klmno"}
    rows = [(i, _text(luck, letters[k], 60), k) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    got = mixing.mix(docs, docs.selectExpr("doc_id", "kind as domain"), {"good": 0.95, "plain": 0.05, "toxic": 0.0}).toPandas()
    rates = got.assign(kind=[kinds[i] for i in got["doc_id"]]).groupby("kind")["rate"]
    assert rates.min()["good"] >= 1 and rates.min()["plain"] > 2 and rates.max()["toxic"] == 0
    docs.selectExpr("doc_id", "int(kind = 'toxic') as toxic", "int(kind = 'good') as quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.mix_to_targets(spark, docs, str(tmp_path)).groupBy("kind").count().collect()
    assert {r["kind"]: r["count"] for r in kept} == {"good": 1500, "plain": 20}


def _members(spark, rows):
    return spark.createDataFrame(rows, "n_tokens long, membership array<int>")


def _shares(members, rate, n):
    got = members.withColumn("rate", rate).toPandas()
    read = np.array([sum(r.n_tokens * r.rate * r.membership[d] for r in got.itertuples()) for d in range(n)])
    return got, read / read.sum()


def test_rates_meet_targets_when_documents_belong_to_several_domains(spark):
    luck = np.random.default_rng(11)
    rows = []
    for _ in range(400):
        p = luck.multinomial(100, luck.dirichlet([3, 0.4, 0.3]))
        rows.append((int(luck.integers(1, 500)), p.tolist()))
    for targets in ([0.6, 0.2, 0.2], [0.3, 0.6, 0.1], [0.9, 0.05, 0.05]):
        members = _members(spark, [*rows, (0, [100, 0, 0])])
        got, shares = _shares(members, mixing.fit_rates(members, np.array(targets)), 3)
        assert np.abs(shares / targets - 1).max() < 0.01
        assert got["rate"].min() >= 1


def test_targets_out_of_reach_are_approached_and_unwanted_documents_left_out(spark):
    members = _members(spark, [(1000, [60, 40, 0]), (1000, [50, 50, 0]), (500, [10, 10, 80]), (10, [0, 0, 100])])
    got, shares = _shares(members, mixing.fit_rates(members, np.array([0.9, 0.1, 0.0])), 3)
    assert 0.58 < shares[0] <= 0.6 and shares[2] == 0
    assert 1 <= got["rate"].max() < 20


def test_expected_shares(spark):
    mixed = spark.createDataFrame([(10, 2.0, {"a": 0.5, "b": 0.5}), (30, 1.0, {"a": 1.0, "b": 0.0}), (99, 0.0, {"a": 0.0, "b": 1.0})], "n_tokens long, rate double, membership map<string,double>")
    assert {r.domain: r.share for r in mixing.expected_shares(mixed).collect()} == {"a": 0.8, "b": 0.2}


def test_a_domain_with_few_labels_is_learned(spark):
    luck = random.Random(9)
    kinds = ["good"] * 2500 + ["plain"] * 500 + ["toxic"] * 5
    letters = {"good": "abcde", "plain": "vwxyz", "toxic": "klmno"}
    docs = spark.createDataFrame([(i, _text(luck, letters[k], 20), k) for i, k in enumerate(kinds)], "doc_id long, text string, domain string")
    domains, _ = mixing.fit(docs, docs.select("doc_id", "domain"), sample=75)
    assert domains == ["good", "plain", "toxic"]


def test_leaks_are_dropped_by_text_when_ids_are_null_or_repeated(spark, tmp_path):
    luck = random.Random(10)
    words = _vocabulary(luck, 2000)
    passage = lambda n: " ".join(luck.choice(words) for _ in range(n))
    item = f"{passage(25)}. {passage(4)}."
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, passage(70)) for i in range(30)] + [(None, f"{passage(20)} {item}"), (3, f"{item} {passage(20)}"), (None, "clean")]
    kept = corpus_pipeline.remove_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {r for r in rows if item not in r[1]}


def test_the_latent_space_is_fitted_to_every_passage(spark):
    """Made-up texts: a very long one, and short ones that each have a word of their own."""
    rare = [f"word{i}" for i in range(40)]
    docs = spark.createDataFrame([(w,) for w in rare], "text string").union(spark.range(1).select(F.repeat(F.lit("often "), 6_000_000)))
    terms = np.unique(words([" ".join([*rare, "often"])])[0])
    space = decontaminate._latent_space(docs, terms, np.ones(len(terms)))
    assert np.linalg.norm(space, axis=1).min() > 0.9  # 0 for a word that was left out


def test_rows_are_added_to_places_that_repeat():
    luck = np.random.default_rng(0)
    to, take, table = luck.integers(0, 9, 200), luck.integers(0, 30, 200), luck.random((30, 4))
    total, expected = np.ones((12, 4)), np.ones((12, 4))
    np.add.at(expected, to, table[take])
    decontaminate._add_rows(total, to, table, take)
    assert np.allclose(total, expected)
    decontaminate._add_rows(total, to[:0], table, take[:0])
    assert np.allclose(total, expected)


def test_words_with_equal_low_bits_are_told_apart():
    terms = np.array([5, 7, 5 + (1 << 18), 5 + (1 << 19)], np.uint64)
    at, term = decontaminate._Filter(terms).find(np.array([5 + (1 << 20), 5, 5 + (1 << 18), 6, 5 + (1 << 19), 7], np.uint64))
    assert (at.tolist(), term.tolist()) == ([1, 2, 4, 5], [0, 2, 3, 1])


def test_latent_space_is_that_of_all_terms_common_or_not(spark):
    """More terms than are held as a full matrix: the space still spans every passage."""
    luck = random.Random(5)
    groups = [[f"w{g}x{i}" for i in range(6)] for g in range(60)]
    docs = spark.createDataFrame([(" ".join(luck.choice(groups)),) for _ in range(3000)], "text string")
    terms = np.unique(words([" ".join(w for g in groups for w in g)])[0])
    assert len(terms) > decontaminate.OFTEN
    space = decontaminate._latent_space(docs, terms, np.ones(len(terms)))
    for group in groups:  # words that always stand together point the same way
        own = space[np.searchsorted(terms, words([" ".join(group)])[0]), : len(groups)]
        assert np.linalg.norm(own - own.mean(axis=0)) < 1e-4 and np.linalg.norm(own[0]) > 0.3
