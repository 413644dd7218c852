from __future__ import annotations

import random
import re
from collections import Counter

from spreadlab.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and (a[same:] == b[same + 1:] or a[same + 1:] == b[same + 1:])


def expected(texts):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    forms = {}
    for w, others in near.items():
        top = min(others, key=lambda o: (-words[o], o), default=None)
        if top and words[top] >= 5 * words[w]:
            forms[w] = top
    rows = set()
    for w, n in words.items():
        root = w
        while root in forms:
            root = forms[root]
        rows.add((w, n, forms.get(w), root, len(near[w]), words.get(forms.get(w))))
    return rows


def test_against_comparing_all_pairs(documents):
    # Made-up words: a few stems, changed at random up to three times in a row.
    rng = random.Random(5)
    counts = {}
    for stem in ("believe", "receive", "éternel", "abcabcabc", "bcabcabca", "Münster", "aaaaaaa"):
        word, n = stem, 700
        for _ in range(60):
            counts.setdefault(word, n)
            at, kind = rng.randrange(len(word)), rng.randrange(3)
            new = rng.choice("abeiév")
            word = word[:at] + new * (kind > 0) + word[at + (kind < 2):]
            n = max(4, n // rng.choice((1, 2, 6)))
            if rng.random() < 0.2:
                word, n = stem, 700
    texts = [" ".join([w] * n) for w, n in counts.items()] + [None, "", "short Words 123", "BELIEVE, believe!"]
    texts += texts[-1:]
    got = spelling_variants(documents(list(enumerate(texts))))
    assert got.columns == ["word", "n", "form", "root", "n_near", "form_n"]
    rows = {tuple(r) for r in got.collect()}
    assert rows == expected(texts)
    assert any(form and root != form for _, _, form, root, *_ in rows)


def test_no_documents(documents):
    assert spelling_variants(documents([(1, "x")]).where("doc_id = 2")).count() == 0
