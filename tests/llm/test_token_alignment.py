from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from spreadlab.llm.merge_encoding import token_bytes
from spreadlab.llm.pair_table import PairTable
from spreadlab.llm.piece_encoding import default_model
from spreadlab.llm.token_alignment import align_documents, default_vocabulary

TEXTS = ["", None, "a ▁ b", "The quick brown fox's 日本語 <|endoftext|> </s>\n\n  x\t y  ", "héé  the the information", "  lead ",
         "\r\n", "x" * 500, "information theory for the information age", "the the the", "a", " "]


def spans(ids, size):
    at, out = 0, []
    for i in ids:
        out.append((at, at + size(i), i))
        at += size(i)
    return out


@pytest.fixture(scope="module")
def expected():
    """Every pair of tokens compared."""
    a_side = Tokenizer.from_file(default_vocabulary())
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=default_model())
    with open(default_vocabulary(), encoding="utf-8") as f:
        a_bytes = token_bytes(json.load(f))

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    per = []
    for text in TEXTS:
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not text or b"".join(a_bytes[i] for i in a) != b"".join(map(b_bytes, b)):
            per.append(None)
            continue
        a, b = spans(a, lambda i: len(a_bytes[i])), spans(b, lambda i: len(b_bytes(i)))
        cuts, groups, last = sorted({e for _, e, _ in a} & {e for _, e, _ in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in side if last <= s and e <= cut) for side in (a, b)))
            last = cut
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        per.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    counts = Counter(p for x in per if x for p in set(x[3]))
    best = {i: max(n for (k, _), n in counts.items() if k == i) for i, _ in counts}
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (*x[:3], len(x[3]), sum(counts[p] == best[p[0]] for p in x[3]), sum(counts[p] for p in x[3]), x[4]) for x in per]


@pytest.mark.parametrize("table_pairs", [1 << 22, 40])
def test_against_comparing_all_tokens(documents, expected, table_pairs):
    found = align_documents(documents(list(enumerate(TEXTS))).repartition(3), table_pairs=table_pairs)
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == expected


def test_repeated_rows_and_no_documents(documents):
    docs = documents([(1, "the same"), (1, "the same"), (None, "the")])
    rows = sorted((r.doc_id or 0, r.n_links, r.n_best, r.count_sum) for r in align_documents(docs).collect())
    assert rows == [(0, 1, 1, 3), (1, 2, 2, 5), (1, 2, 2, 5)]
    assert align_documents(docs.where("doc_id = 7")).count() == 0


def test_pair_table_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 62, 50_000, dtype=np.uint64))
    for some in (keys, keys[:1], keys[:0]):
        table = PairTable(some)
        assert sorted(table.slots(some).tolist()) == list(range(len(some)))
        assert (table.slots(some + np.uint64(1 << 63)) == -1).all()
