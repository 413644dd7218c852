from __future__ import annotations

import random
import re

from spreadlab.llm import near_documents
from spreadlab.llm.near_documents import near_document_groups, without_near_copies


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words)} if 0 < len(words) < n else set(zip(*(words[k:] for k in range(n))))


def model(rows, n=2):
    """Links between all pairs, then the smallest id reachable."""
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    lowest = {}
    for g, (doc_id, _) in zip(group, rows):
        lowest[g] = min(doc_id, lowest.get(g, doc_id))
    return sorted((d, len(s), lowest[g], d == lowest[g]) for (d, _), s, g in zip(rows, sets, group))


def result(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_shingles", "component_id", "kept").collect())


def test_edited_copies(documents):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, doc_id = [], 1000
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(2, 200))]
        for edits in (0, 0, 1, 2, 5, 9, 20, 40):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            doc_id -= 1
            rows.append((doc_id, " ".join(copy).upper() if edits == 1 else "\n".join(copy)))
    assert result(near_document_groups(documents(rows), shingle_words=2)) == model(rows)


def test_chain_is_one_group(documents):
    """Neighbours are similar, the ends are not."""
    words = [f"x{i}" for i in range(160)]
    rows = [(i, " ".join(words[4 * i: 4 * i + 80])) for i in range(20)]
    assert result(near_document_groups(documents(rows), shingle_words=2)) == model(rows)


def test_odd_rows(documents):
    rows = [(1, None), (2, ""), (3, " \t"), (4, "One"), (5, "one"), (6, "one one"), (7, "a b " * 50_000), (7, "a b " * 50_000)]
    assert result(near_document_groups(documents(rows), shingle_words=2)) == model(rows)
    assert near_document_groups(documents(rows[:0])).count() == 0
    rows = [(None, "p q r"), (None, "p q r"), (3, "p q r"), (None, "s t")]
    got = near_document_groups(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 3, False), (0, 3, False), (3, 3, True)]


def test_one_of_each_group_stays(documents):
    docs = documents([(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (3, "other words"), (4, None)])
    left = without_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]


def test_a_family_of_unlike_members(documents):
    """Texts that are each like a common one to about the limit, some like each other,
    some cut short, some with a common addition."""
    rng = random.Random(9)
    base, extra = [f"x{i}" for i in range(120)], [f"e{i}" for i in range(40)]
    rows = []
    for i in range(90):
        copy = rows[rng.randrange(len(rows))][1].split() if i and rng.random() < 0.4 else base[:]
        for _ in range(rng.choice((2, 7, 8, 9, 11, 14))):
            copy[rng.randrange(len(copy))] = f"r{rng.randrange(2000)}"
        if rng.random() < 0.3:
            copy = copy[rng.randrange(25):len(copy) - rng.randrange(25)] or copy
        if rng.random() < 0.3:
            copy += extra[rng.randrange(10):]
        rows.append((i, " ".join(copy)))
    for n in (2, 5):
        assert result(near_document_groups(documents(rows), shingle_words=n)) == model(rows, n)
    assert len({component for _, _, component, _ in model(rows)}) > 20


def test_texts_without_an_id_are_judged_by_themselves(documents):
    rows = [(None, "a b c"), (None, "d e f"), (None, "D e f"), (None, None), (None, ""), (7, "g h"), (7, "i j"), (7, "i j"),
            (8, "g h"), (9, "a b c"), (5, "i j")]
    left = without_near_copies(documents(rows))
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in left.collect()) == [
        (0, ""), (0, ""), (0, "d e f"), (5, "i j"), (7, "g h"), (9, "a b c")]


def test_copies_are_judged_by_five_words(documents):
    """Every twentieth word differs: most word pairs are shared, few runs of five are."""
    words = [f"x{i}" for i in range(200)]
    edited = [f"y{i}" if i % 20 == 10 else w for i, w in enumerate(words)]
    rows = [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words[:-1])), (4, "a b c"), (5, "A b c"), (6, "a b")]
    docs = documents(rows)
    assert result(near_document_groups(docs)) == model(rows, 5)
    assert sorted(r.doc_id for r in without_near_copies(docs).collect()) == [1, 2, 4, 6]
    assert sorted(r.doc_id for r in without_near_copies(docs, shingle_words=2).collect()) == [1, 4, 6]


def test_all_pairs_of_the_sample(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert result(near_document_groups(docs, shingle_words=2)) == model(rows)


def test_compared_pairs_grow_with_the_family(documents, monkeypatch):
    """Half of the texts are like the common one, half just too unlike it."""
    compared = []
    confirmed = near_documents._Corpus.confirmed

    def counted(corpus, pairs, *rest):
        compared.append(pairs.count())
        return confirmed(corpus, pairs, *rest)

    monkeypatch.setattr(near_documents._Corpus, "confirmed", counted)
    rng = random.Random(5)
    base = [f"x{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 401):
        copy = base[:]
        for k in rng.sample(range(0, 150, 2), 4 if i % 2 else 10):
            copy[k] = f"r{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(copy)))
    assert result(near_document_groups(documents(rows), shingle_words=2)) == model(rows)
    assert sum(compared) < 10 * len(rows)


def test_texts_stay_in_place_when_few_go(spark, documents, capsys):
    """The short list of removed ids goes to the texts; the long one of kept ids would not fit."""
    docs = documents([(i, f"a{i} b{i} c{i}") for i in range(3000)] + [(3000 + i, f"A{i} b{i} c{i}") for i in range(5)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    try:
        left = without_near_copies(docs)
        left.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(r.doc_id for r in left.select("doc_id").collect()) == list(range(3000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
