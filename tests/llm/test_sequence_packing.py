from __future__ import annotations

import random
from collections import defaultdict

from tokenizers import Tokenizer

from spreadlab.llm.merge_encoding import ByteEncoder, WordEncoder
from spreadlab.llm.sequence_packing import default_vocabulary, pack_documents, pack_lengths
from spreadlab.llm.token_alignment import default_vocabulary as byte_vocabulary

ODD = ["", " ", "İ Σας ΟΔΟΣ", "á é", "it's I'LL x'd 's", "1²¾ ½", "\x1c a\x1fb \x85 \xa0c", "<|endoftext|> a", "日本語 😀",
       "ﬁne ① ½", "don't\n\n\t x", "a" * 5000]


def best_fit(counts, capacity):
    """Sequences that plain best-fit decreasing opens."""
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(capacity - length)
    return len(rooms)


def test_runs_pack_like_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 7, 16, 30, 64])
        counts = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(rng.randint(0, 12))}
        filled, numbers = defaultdict(list), defaultdict(list)
        for length, first, n, each, sequence, offset in pack_lengths(counts, capacity):
            for i in range(n):
                filled[sequence + i // each].append((offset + i % each * length, length))
                numbers[length].append(first + i)
        assert {k: sorted(v) for k, v in numbers.items()} == {k: list(range(n)) for k, n in counts.items()}
        assert sorted(filled) == list(range(best_fit(counts, capacity)))
        for pieces in filled.values():
            at = 0
            for offset, length in sorted(pieces):
                assert offset == at
                at += length
            assert at <= capacity


def test_encoders_give_the_ids_of_the_library():
    rng = random.Random(4)
    letters = [range(256), range(97, 123), range(0x2500), [32, 39]]
    texts = ODD + ["".join(chr(rng.choice(rng.choice(letters))) for _ in range(60)) for _ in range(1500)]
    for path, make, special_as_text in ((default_vocabulary(), WordEncoder, False), (byte_vocabulary(), ByteEncoder, True)):
        with open(path, encoding="utf-8") as f:
            encoder = make(f.read())
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = special_as_text
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_documents_are_cut_and_fill_sequences_without_gaps(documents):
    rng = random.Random(2)
    texts = [*ODD, None, *(" ".join(rng.choices("ab cd ef".split(), k=rng.randint(1, 90))) for _ in range(60))]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    library = Tokenizer.from_file(default_vocabulary())
    whole = sorted(tuple(library.encode(t or "", add_special_tokens=False).ids + [1]) for _, t in rows)
    packed = pack_documents(documents(rows).repartition(5), capacity=50).collect()
    sequences, pieces = defaultdict(list), defaultdict(dict)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = [int.from_bytes(r.ids[i: i + 4], "little") for i in range(0, len(r.ids), 4)]
        assert len(ids) == r.length <= 50 and r.start == 50 * r.piece
        pieces[r.doc_id].setdefault(r.piece, []).append(ids)
    assert pieces.pop(3) == {0: [library.encode(texts[3], add_special_tokens=False).ids + [1]] * 2}
    joined = [tuple(sum((p[k][0] for k in sorted(p)), [])) for p in pieces.values()]
    assert sorted(joined + [tuple(library.encode(texts[3], add_special_tokens=False).ids + [1])] * 2) == whole
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 50
    assert len(sequences) <= -(-sum(map(len, whole)) // 50) + 1
    assert pack_documents(documents(rows).where("doc_id = -1")).count() == 0
