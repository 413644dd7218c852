"""Operators over small tables that the tests make up."""

from __future__ import annotations

import re

import numpy as np
import pytest

from spreadlab.llm.near_vectors import near_vector_groups
from spreadlab.llm.quality_model import quality_scores, without_poor_texts
from spreadlab.llm.quality_rules import apply_quality_rules
from spreadlab.llm.source_mix import mix_documents, mixed_words, shard_quotas
from spreadlab.llm.url_filter import judge_urls, labelled_urls


def test_near_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 16))
    x = np.repeat(base, 5, axis=0) + rng.normal(size=(200, 16)) * rng.choice([0, 0.1, 0.3, 0.4], (200, 1))
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(200), x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15),
           (905, [1.0, 2.0])]
    got = near_vector_groups(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    ids = np.array([r[0] for r in rows])
    reach = links.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    expected = {int(i): (int(n) - 1, int(ids[r].min())) for i, n, r in zip(ids, links.sum(axis=1), reach)}
    expected |= {i: (0, i) for i, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == expected


def test_mix_meets_targets(documents):
    sizes = {"a": 400, "b": 9000, "c": 700, None: 900}
    rows, i = [], 0
    for source, total in sizes.items():
        for _ in range(20):
            rows.append((i, "w " * (total // 20), "en", source))
            i += 1
    rows += [(i, None, "en", "a"), (i + 1, "", "en", "b"), (0, rows[0][1], "en", "a")]
    got = mixed_words(documents(rows)).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    # Weights 5, 2, 1, 5 over 11020 words: three sources are full, the rest goes to b.
    targets = {420: 1260, 9000: 4960, 700: 2100, 900: 2700}
    for size, target in targets.items():
        own = [r for r in got if r.source_size == size]
        assert own[0].target == pytest.approx(target) and abs(sum(r.taken for r in own) - target) <= 4
        assert all(sum(r.shard_words) == r.taken and min(r.shard_words) >= 0 for r in own)
        assert all(abs(sum(words) - target / 8) <= 4 for words in zip(*(r.shard_words for r in own), strict=True))
    assert sorted(map(tuple, mixed_words(documents(rows)).collect()), key=str) == sorted(map(tuple, got), key=str)
    mixed = mix_documents(documents(rows))
    assert mixed.columns == documents(rows).columns
    assert abs(sum(len(r.text.split()) for r in mixed.collect()) - 11020) <= 500
    assert mixed_words(documents(rows[:0])).count() == 0


def test_blocks_go_to_the_highest_quotients(spark):
    targets = {"a": 5300.0, "b": 2400.0, "c": 1299.6, "d": 1000.0, "e": 0.4, "f": 0.0}
    shards, blocks = 4, 10
    won = {k: [0] * shards for k in targets}
    for i in range(shards * blocks):  # one block at a time
        best = min(targets, key=lambda k: (-targets[k] / (2 * sum(won[k]) + 1), k))
        won[best][i // blocks] += 1
    table = spark.createDataFrame(list(targets.items()), "key string, target double")
    got = {(r.key, r.shard): r.quota for r in shard_quotas(table, shards, blocks).collect()}
    assert len(got) == shards * len(targets)
    for key, own in won.items():
        assert [got[key, s] for s in range(shards - 1)] == [n * 250 for n in own[:-1]]
        assert sum(got[key, s] for s in range(shards)) == round(targets[key])
        assert abs(got[key, shards - 1] - own[-1] * 250) <= 250


def test_mix_keeps_a_tiny_source_beside_a_huge_one(documents):
    huge = [(i, "w " * 100_000, "en", "huge") for i in range(100)]
    docs = documents(huge + [(1000 + i, "w " * 10, "en", "tiny") for i in range(5)])
    got = mixed_words(docs).collect()
    assert [r.taken for r in got if r.source_size == 50] == [30] * 5
    assert sum(r.taken for r in got) == pytest.approx(10_000_050, abs=2)
    assert mix_documents(docs).where("source = 'tiny'").count() == 15


def test_quality_on_held_out_documents(spark, small, documents):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_scores(docs, labels).where("held_out").join(labels.select("doc_id", "quality"), "doc_id").collect()
    assert len(scored) > 40
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.9
    odd = documents([(1, None), (2, ""), (None, "x"), (3, "x")])
    empty = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(odd, empty).collect()} == {0.5}
    assert without_poor_texts(odd, empty).columns == odd.columns


def test_quality_rules(documents):
    words = [f"word{i}" for i in range(100)]
    texts = [" ".join(words), " ".join(words[:19]), " ".join(words[:10] * 3), None, "", "é #x\né #x\n\n\n" + " ".join(words[:30])]
    got = {r.doc_id: r for r in apply_quality_rules(documents([(i, t) for i, t in enumerate(texts)] * 2)).collect()}
    for i, text in enumerate(texts):
        tokens = re.findall("[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(tokens[k: k + 8]) for k in range(len(tokens) - 7)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        expected = (len(tokens), sum(map(len, tokens)), len(re.findall("[#*$%&|<>]", text or "")), int(i == 5), len(again))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(tokens) < 20 or 100 * len(again) > 30 * len(tokens))
    assert got[0].kept and not got[1].kept and not got[2].kept


def test_limits_follow_the_source(documents):
    text = lambda i, length: " ".join(f"{i}x{k}".rjust(length, "a") for k in range(25))
    rows = [(i, text(i, 9), "en", "plain") for i in range(400)] + [(400, text(400, 30), "en", "plain")]
    rows += [(i, text(i, 30), "en", "long words") for i in range(500, 520)] + [(600, text(600, 30), "en", "single")]
    lines = [f"{text(700 + k, 9)}\nthe same" for k in range(5)]
    rows += [(700, "\n".join(lines), "en", "plain")]  # 4 of 10 lines repeat
    got = {r.doc_id: r for r in apply_quality_rules(documents(rows)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {400, 600, 700}


def test_corpus_totals_equal_one_sum(spark):
    from spreadlab.llm.quality_model import corpus_totals
    rng = np.random.default_rng(3)
    x, w = rng.normal(size=(1000, 3)), rng.normal(size=7)
    got = corpus_totals(spark.createDataFrame([(r.tolist(),) for r in x], "m array<double>").repartition(7), w)
    full = np.hstack([x, x * x, np.ones((1000, 1))])
    p = 1 / (1 + np.exp(-full @ w))
    assert got.loss == pytest.approx(-np.log(1 - p).mean()) and got.gradient == pytest.approx(full.T @ p / 1000)
    assert got.curve == pytest.approx(full.T @ (full * (p * (1 - p))[:, None]) / 1000)


def test_urls(spark):
    urls = {"https://a.EXAMPLE.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
            "http://notexample.org": ("notexample.org", "", None, "allow"),
            "https://casino-poker.test/x": ("casino-poker.test", "/x", None, "block"),
            "https://village-news.test/x": ("village-news.test", "/x", None, "allow"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, labelled_urls(spark)).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
