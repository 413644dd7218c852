from __future__ import annotations

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from spreadlab.llm.piece_encoding import PieceEncoder, default_model, encode_documents
from spreadlab.llm.token_counts import UnigramCounter, count_tokens

TEXTS = ["", " ", "  ", "a  b", "▁a ▁ b", "\n\n x\t", "héé 日本語 😀\u0000", "  lead", "trail  ", "a▁▁b", "<s> </s>", "ﬁne ① ½",
         "ＡＢＣ　ｘ", "é å", "the same the same", "x" * 3000]


@pytest.fixture(scope="module")
def model():
    with open(default_model(), "rb") as f:
        return f.read()


def variant(model, rules, squeeze):
    """The model with one of the library's own character maps."""
    spec = formats.ModelProto.FromString(model)
    if rules:
        made = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        spec.normalizer_spec.precompiled_charsmap = formats.ModelProto.FromString(
            made).normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = squeeze
    return spec.SerializeToString()


@pytest.mark.parametrize("rules, squeeze", [(None, False), (None, True), ("nmt_nfkc", True), ("nfkc_cf", False)])
def test_ids_and_offsets_are_those_of_the_library(model, rules, squeeze):
    encoder = PieceEncoder(variant(model, rules, squeeze))
    for text, (ids, ends) in zip(TEXTS, encoder.encode(TEXTS)):
        expected = encoder.library.encode(text, return_type="proto").pieces
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids == [p.id for p in expected], text
        for i, end, piece in zip(ids, ends.tolist(), expected):
            if not encoder.is_byte[i]:  # the library gives all bytes of a character one end
                assert end == piece.end, text


def test_documents_round_trip(documents, model):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "a  b"), (None, None)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = encode_documents(documents(rows)).collect()
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(sorted(got, key=lambda r: (r.doc_id is None, r.doc_id or 0)),
                                   sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert (row.n_tokens, row.ids, row.decoded) == (len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids))
        assert row.decoded == (text or "").replace("▁", " ")
    assert encode_documents(documents(rows[:0])).count() == 0


def test_unigram_counts(documents, model):
    """Against every cut of short words, with the best score and the longest last piece."""
    spec = formats.ModelProto.FromString(model)
    scores = {p.piece: p.score for p in spec.pieces if p.type == p.NORMAL}
    counter = UnigramCounter(model)

    def cut(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[a][0] + scores[word[a:end]], -a, best[a][1] + 1) for a in range(end) if word[a:end] in scores]
            options = options or [(best[-1][0] + counter.unknown, 0, best[-1][1] + len(word[end - 1].encode()))]
            top = max(o[0] for o in options)
            best.append(min(((-a, top, n) for s, a, n in options if s == top))[1:])
        return best[-1][1]

    words = ["theatist", "information", "héé", "日本語😀", "a", "####", "Licensed", "inoneha", "é\n\n"]
    for word in words:
        assert counter.count(word) == cut("▁" + word), word
    text = " ".join(words)
    got = count_tokens(documents([(1, text), (1, text), (2, None), (3, "")])).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(1, sum(map(counter.count, words)))] * 2 + [(2, 0), (3, 0)]
