"""Subword encoding with SentencePiece models, keeping byte offsets.

A text is first normalised by the rules in the model file: at each position the
longest entry of the compiled character map is replaced, and every byte of the
result remembers the source byte it came from.  The library then splits the
normalised text into pieces, and each piece is projected back to its bytes in
the source.  Pieces tile the text, so the end of each piece is all that is kept.

Most models never join a space to the word before it.  For these, and when the
model has no character map, a text is encoded word by word and words that occur
again are looked up, which gives the same ids in a fraction of the time.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlab.workers import ready_workers, return_freed_memory
from spreadlab.tables import read_table

SPACE = "▁"
# Words whose ids a worker remembers; it starts over when they are reached.
REMEMBERED_WORDS = 200_000
_WORD = re.compile(r" +[^ ]*")


def default_model() -> str:
    """The model file named by the TOKENIZER_DIR environment variable's folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class CharacterMap:
    """The compiled character map of a model: a double-array trie over UTF-8
    bytes whose leaves point at replacement strings."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest entry that starts at ``at``."""
        if not self.units:
            return None
        jump = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node, best = jump(self.units[0]), None
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= jump(unit)
            if unit & 0x100:
                best = (self.units[node] & 0x7FFFFFFF, i + 1 - at)
        if best is None:
            return None
        start = best[0]
        return self.replacements[start: self.replacements.index(b"\0", start)], best[1]


class PieceEncoder:
    """Encodes and decodes with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = type(spec.normalizer_spec).FromString(spec.normalizer_spec.SerializeToString())
        self.space_last = spec.trainer_spec.treat_whitespace_as_suffix
        if any(p.type == p.USER_DEFINED for p in spec.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.library = SentencePieceProcessor(model_proto=model)
        # The same pieces without any normalisation of their own.
        rules = spec.normalizer_spec
        rules.precompiled_charsmap = b""
        rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
        self.plain = SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.is_byte = np.array([p.type == p.BYTE for p in spec.pieces])
        source = [1 if p.type == p.BYTE else len(p.piece.replace(SPACE, " ").encode()) for p in spec.pieces]
        self.source_bytes = np.array(source, dtype=np.int64)
        self.by_word = (
            not self.map.units and not self.rules.remove_extra_whitespaces and self.rules.add_dummy_prefix
            and not self.space_last and spec.trainer_spec.byte_fallback
            and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in spec.pieces))
        self.known: dict[str, bytes] = {}

    def normalised(self, text: str) -> tuple[bytes, list[int]]:
        """The normalised text and, for each of its bytes and its end, the offset
        of the source byte it comes from."""
        source, out, origin = text.encode(), bytearray(), []
        mark, squeeze = SPACE.encode(), self.rules.remove_extra_whitespaces
        if not source:
            return b"", [0]

        def add(piece: bytes, at: int) -> None:
            piece = piece.replace(b" ", mark) if self.rules.escape_whitespaces else piece
            out.extend(piece)
            origin.extend([at] * len(piece))

        at, after_space, begun = 0, squeeze, False
        while at < len(source):
            found = self.map.longest(source, at)
            if found is None:
                lead = source[at]
                size = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = source[at: at + size], size
            piece, size = found
            if after_space:
                piece = piece.lstrip(b" ")
            if not begun and (piece or not squeeze):
                begun = True
                if self.rules.add_dummy_prefix and not self.space_last:
                    add(b" ", at)
            if piece:
                add(piece, at)
                after_space = squeeze and piece.endswith(b" ")
            at += size
        end = len(source)
        blank = mark if self.rules.escape_whitespaces else b" "
        while squeeze and out.endswith(blank):
            end = origin[len(out) - len(blank)]
            del out[len(out) - len(blank):], origin[len(out):]
        if begun and self.rules.add_dummy_prefix and self.space_last:
            add(b" ", end)
        return bytes(out), [*origin, end]

    def _encode_aligned(self, text: str) -> tuple[bytes, np.ndarray]:
        plain, origin = self.normalised(text)
        plain = plain.decode()
        ids = np.array(self.plain.encode(plain), dtype="<u4")
        pieces = self.plain.encode(plain, out_type=str)
        sizes = [1 if self.is_byte[i] else len(p.encode()) for i, p in zip(ids, pieces)]
        return ids.tobytes(), np.array(origin, dtype="<u4")[np.cumsum(sizes, dtype=np.int64)]

    def encode(self, texts: list[str]) -> list[tuple[bytes, np.ndarray]]:
        """Per text: its ids as little-endian unsigned 32-bit integers, and for each
        piece the offset in UTF-8 bytes at which it ends in the source."""
        split = [_WORD.findall(f" {t}") if self.by_word and t and SPACE not in t else None for t in texts]
        new = list(set().union(*(w for w in split if w)).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(set().union(*(w for w in split if w)))
        for word, ids in zip(new, self.plain.encode(new, num_threads=1)):
            self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
        out = []
        for text, words in zip(texts, split):
            if words is None:
                out.append(self._encode_aligned(text))
            else:
                ids = b"".join(map(self.known.__getitem__, words))
                ends = np.cumsum(self.source_bytes[np.frombuffer(ids, "<u4")]) - 1
                out.append((ids, ends.astype("<u4")))
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


_encoders: dict[int, PieceEncoder] = {}


def encoder_for(model: bytes) -> PieceEncoder:
    """One encoder per model and worker."""
    return_freed_memory()
    key = hash(model)
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


ENCODED = "n_tokens long, ids binary, ends binary, decoded string"


def encoded(text: Column | str, model_path: str | None = None) -> Column:
    """A struct of ``n_tokens``, ``ids``, ``ends`` and ``decoded`` for a text column.

    ``ids`` holds the begin id, the ids of the text and the end id; ``ends`` the
    end of each piece of the text in its UTF-8 bytes; both are packed as
    little-endian unsigned 32-bit integers.  ``decoded`` is the text that the ids
    give back.  A null text is encoded as an empty one.
    """
    with open(model_path or default_model(), "rb") as f:
        model = f.read()

    def encode(texts: pa.Array) -> pa.Array:
        encoder = encoder_for(model)
        begin, end = (struct.pack("<I", i) for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        columns = [], [], [], []
        texts = texts.to_pylist()
        for at in range(0, len(texts), 64):
            for ids, ends in encoder.encode([t or "" for t in texts[at: at + 64]]):
                ids = begin + ids + end
                for column, value in zip(columns, (len(ids) // 4, ids, ends.tobytes(),
                                                   encoder.decode(np.frombuffer(ids, "<u4").tolist()))):
                    column.append(value)
        types = pa.int64(), pa.binary(), pa.binary(), pa.string()
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["n_tokens", "ids", "ends", "decoded"])

    return F.arrow_udf(encode, ENCODED)(text)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids, ends, decoded)``, one row per row of ``docs``; see
    :func:`encoded`.  Other columns of ``docs`` are not looked at."""
    ready_workers(docs.sparkSession)
    return docs.select("doc_id", encoded("text", model_path).alias("e")).select("doc_id", "e.*")


def piece_encoding_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids, the piece ends and the decoded text of every document."""
    done = encode_documents(read_table(spark, folder, "documents"))
    return done.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"), F.sha2("ends", 256).alias("ends_sha256"))
