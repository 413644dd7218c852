"""Texts, credentials and personal data here are made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from spreadlab.llm import personal_data, secret_scan
from spreadlab.llm.personal_data import fixed_spans, mask_personal_data, personal_spans
from spreadlab.llm.secret_scan import find_secrets, guess_bits, secret_spans, word_ranks

CARD = "4111 1111 1111 1111"


def plain_personal(text):
    """The fixed forms by their plain patterns."""
    out = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    digits = lambda s: re.sub("[^0-9]", "", s)
    out += [(*m.span(), "card") for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 14 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    out += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 10 <= len(digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], personal_data.ORDER[s[2]]))


def plain_secrets(text):
    words = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w)
                     for w in ("password", "passwd", "secret", "token", "api_?key"))
    out = [(*m.span(), "assign") for m in re.finditer(
        f"({words})" + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    out += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out, key=lambda s: (s[0], secret_scan.ORDER[s[2]]))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(
    ["+1", "+", "@", ".", "-", " ", "(", ")", "a.b", "x@y.z", "10.0.0.1", "256", "7", "12345", CARD, "é", "\n", "%", "0" * 9]),
    max_size=14))
def test_personal_forms_match_plain_patterns(parts):
    text = "".join(parts)
    assert fixed_spans(text) == plain_personal(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(
    ["password", "PassWd", "secret", "tokeN", "api_key", "apikey", "=", ":", " ", '"', "'", "abc123", "f" * 13, "AKIA",
     "AKIAZ09", "Q" * 9, "ſ", "K", "\n", ".", "é"]), max_size=14))
def test_secret_forms_match_plain_patterns(parts):
    text = "".join(parts)
    assert [s for s in secret_spans(text) if s[2] != secret_scan.GUESSED] == plain_secrets(text)


def test_guess_cost():
    for cheap in ("changeme", "password123", "xxxxxxxxxxxx", "qwerty2019", "Summer2020", "P@ssw0rd", ""):
        assert guess_bits(cheap) < 20
    for costly in ("Zk8!qP2#vR", "b7tdb7az4a5q", "uH3-kk9.Xw2"):
        assert guess_bits(costly) > 40
    text = "pwd is Zk8!qP2#vR. pwd: changeme12 and https://me:Tq9zLw4mXy@host.test/"
    assert [text[a:b] for a, b, _ in secret_spans(text)] == ["Zk8!qP2#vR", "Tq9zLw4mXy"]


def test_prose_holds_no_credentials():
    ranks = word_ranks(secret_scan.default_vocabulary())
    for prose in ("The mountain pass is beautiful", "our pass: international", "credentials: university degree",
                  "la clave es importante", "the pass is wonderful-experience"):
        assert secret_spans(prose, ranks) == []
    # Invented credentials.
    for value in ("Zk8!qP2#vR", "b7tdb7az4a5q", "mountain-harvest-window-pencil"):
        assert [s[2] for s in secret_spans(f"the pass is {value}", ranks)] == [secret_scan.GUESSED]


def test_very_long_texts_take_linear_time():
    for piece in ("1", "a", "+1 ", "a@", "password ", "1.", "f", "AKIA", "pwd: "):
        text = piece * (200_000 // len(piece))
        fixed_spans(text)
        secret_spans(text[:60_000])


ROWS = [(1, None), (2, ""), (3, f"mail me: jo.doe@mail.test or +1 (314) 555-0100, card {CARD}."), (3, "10.1.2.3"),
        (4, "call +1 (314) 555-0100 466362261 now"), (None, "version 10.20.30.400 of é 12-34")]


def test_personal_spans_and_masks(documents):
    docs = documents(ROWS)
    got = personal_spans(docs).collect()
    assert len(got) == len(ROWS)
    kinds = {(r.doc_id, len(r.spans)): [s.kind for s in r.spans] for r in got}
    assert kinds[(3, 3)] == ["email", "phone", "card"] and kinds[(3, 1)] == ["ip"] and kinds[(1, 0)] == []
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = [(r.text, r.n_chars) for r in masked.collect()]
    text = "mail me: [email] or [phone], card [card]."
    assert (text, len(text)) in texts and (None, None) in texts and ("version 10.20.30.400 of é 12-34", 31) in texts
    assert personal_spans(documents(ROWS[:0])).count() == 0


def test_secret_rows(documents):
    docs = documents([(1, None), (2, "é token=abcdef12 x"), (2, "é token=abcdef12 x"), (None, "")])
    got = sorted((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_secrets(docs).collect())
    assert got == [(0, []), (1, []), (2, [("assign", 2, 16)]), (2, [("assign", 2, 16)])]


def test_digest(spark):
    from spreadlab.llm.spans import span_digest
    from pyspark.sql import functions as F
    df = spark.sql("select array(named_struct('kind', 'hex', 'start', 1, 'end', 30)) as spans, "
                   "cast(array() as array<struct<kind:string,start:int,end:int>>) as none")
    row = df.select(F.sha2(span_digest(F.col("spans")), 256), F.sha2(span_digest(F.col("none")), 256)).first()
    assert tuple(row) == (sha256(b"hex:1:30").hexdigest(), sha256(b"").hexdigest())
