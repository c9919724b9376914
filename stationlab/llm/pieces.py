"""SentencePiece encoding and decoding that knows which bytes of the text each piece stands for.

A model comes with a compiled character map.  The text is normalised by the
longest rule of the map at each place, and every byte of the result keeps the
place it came from.  The pieces then cover the normalised text without gaps, so
their ends lead back to the bytes of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in pieces


def read_model(path: str) -> bytes:
    """The content of a model file, to be sent to the executors with the functions below."""
    with open(path, "rb") as f:
        return f.read()


def compiled_rules(compiled: bytes) -> dict[str, str]:
    """Replacements held by a compiled character map.

    The map is a double-array trie of 32-bit units, preceded by its size in
    bytes and followed by the replacements, each ended by a zero byte.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size :]
    base = (units >> 10) << ((units & 0x200) >> 6)
    labels, letters = units & 0x800000FF, np.arange(1, 256)
    rules, stack = {}, [(int(base[0]), b"")]
    while stack:
        node, key = stack.pop()
        children = node ^ letters
        inside = children < len(units)
        for letter in letters[inside][labels[children[inside]] == letters[inside]].tolist():
            child = node ^ letter
            below, longer = child ^ int(base[child]), key + bytes([letter])
            if units[child] & 0x100:
                at = int(units[below] & 0x7FFFFFFF)
                rules[longer.decode()] = texts[at : texts.index(b"\0", at)].decode()
            stack.append((below, longer))
    return rules


class Normalizer:
    """Normalises texts by the rules of a model and keeps the origin of every byte."""

    def __init__(self, compiled: bytes, add_prefix: bool, remove_extra: bool, escape: bool):
        self.rules, self.add_prefix, self.remove_extra, self.escape = compiled_rules(compiled), add_prefix, remove_extra, escape
        self.longest = max(map(len, self.rules), default=0)
        first = "".join(map(re.escape, sorted({key[0] for key in self.rules})))
        self.starts = re.compile(f"[{first}]") if first else None

    def mapped(self, text: str) -> tuple[str, np.ndarray]:
        """The text with each longest match of a rule replaced, and the origin of each byte of it."""
        data = np.frombuffer(text.encode(), np.uint8)
        origin = np.arange(len(data), dtype=np.int32)
        if not text.isascii():  # all bytes of a character come from where it starts
            origin = np.maximum.accumulate(np.where(data & 0xC0 != 0x80, origin, 0))
        found = self.starts.search(text) if self.starts else None
        if not found:
            return text, origin
        out, origins, done, done_bytes = [], [], 0, 0
        while found:
            at = found.start()
            size = next((n for n in range(self.longest, 0, -1) if text[at : at + n] in self.rules and at + n <= len(text)), 0)
            if size:
                start = done_bytes + len(text[done:at].encode())
                new = self.rules[text[at : at + size]]
                out += [text[done:at], new]
                origins += [origin[done_bytes:start], np.full(len(new.encode()), start)]
                done, done_bytes = at + size, start + len(text[at : at + size].encode())
            found = self.starts.search(text, at + max(size, 1))
        return "".join(out) + text[done:], np.concatenate([*origins, origin[done_bytes:]])

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each byte of it and its end the place in the bytes of ``text``."""
        new, origin = self.mapped(text)
        end = len(text.encode())
        data = np.frombuffer(new.encode(), np.uint8)
        if self.remove_extra and len(data):
            is_space, leading = data == 32, self.mapped(text[0])[0] == " "
            kept = ~is_space | np.append(False, ~is_space[:-1])
            tail = len(new.rstrip(" " + SPACE * self.escape).encode())
            if tail < len(data):
                end, kept[tail:] = int(origin[tail]), False
            data, origin = data[kept], origin[kept]
            new = data.tobytes().decode()
        if not new:
            return "", np.array([end])
        if self.escape:
            origin, new = np.repeat(origin, np.where(data == 32, np.int8(len(SPACE.encode())), np.int8(1))), new.replace(" ", SPACE)
        if self.add_prefix:
            prefix = SPACE if self.escape else " "
            first = origin[0] if self.remove_extra and leading else 0
            new, origin = prefix + new, np.concatenate([np.full(len(prefix.encode()), first, np.int32), origin])
        return new, np.append(origin, np.int32(end))


class PieceCodec:
    """Encoder and decoder for one BPE model.

    Models with symbols of the user's own, or with spaces at the ends of pieces,
    are refused: their texts are cut by other rules.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        trained, spec = proto.trainer_spec, proto.normalizer_spec
        if trained.model_type != trained.BPE or trained.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in proto.pieces):
            raise ValueError("only BPE models with spaces before words and without symbols of the user's own are supported")
        self.normalizer = Normalizer(
            spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        )
        self.library = SentencePieceProcessor(model_proto=model)
        # The same pieces for texts that are normalised already.
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        is_byte = [p.type == kinds.BYTE for p in proto.pieces]
        self.piece_bytes = [
            bytes([int(p.piece[3:-1], 16)]) if b else p.piece.replace(SPACE, " ").encode() for p, b in zip(proto.pieces, is_byte)
        ]
        self.sizes = np.array([1 if b else len(p.piece.encode()) for p, b in zip(proto.pieces, is_byte)], np.int32)
        self.unknown_id = self.library.unk_id()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and the bytes of ``text`` where each starts, followed by the end of the last."""
        normalized, origin = self.normalizer.normalize(text)
        ids = self.segmenter.encode(normalized, return_type="numpy")
        sizes = self.sizes[ids]
        if (ids == self.unknown_id).any():  # an unknown piece is as long as the text it stands for
            sizes = np.array([len(p.encode()) for p in self.segmenter.encode(normalized, out_type=str)], np.int64)
        marked, places = np.empty(len(ids) + 2, "<u4"), np.empty(len(ids) + 3, "<u4")
        marked[0], marked[1:-1], marked[-1] = self.library.bos_id(), ids, self.library.eos_id()
        places[:2], places[2:-1], places[-1] = origin[0], origin[np.cumsum(sizes)], origin[-1]
        return marked, places

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").astype(np.int32))


@lru_cache(maxsize=4)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per worker process."""
    return PieceCodec(model)


def encoder(model: bytes, and_back: bool = False) -> Callable[[Column | str], Column]:
    """A function from a text column to a struct of ``ids`` and ``places``.

    Both are little-endian unsigned 32-bit integers.  ``ids`` begins and ends
    with the model's marks.  Id number i stands for the bytes of the text from
    place i to place i + 1; pieces for single bytes of one character stand for
    nothing but the last, which has all of it.  A null text counts as empty and
    gives the two marks.

    With ``and_back``, the struct also has ``decoded``, the text decoded from the
    ids, so that one Python worker does both.
    """

    @F.pandas_udf("struct<ids: binary, places: binary" + (", decoded: string>" if and_back else ">"))
    def encode(texts: pd.Series) -> pd.DataFrame:
        own, out = codec(model), {"ids": [], "places": []} | ({"decoded": []} if and_back else {})
        for text in texts:
            ids, places = own.encode(text or "")
            out["ids"].append(ids.tobytes())
            out["places"].append(places.tobytes())
            if and_back:
                out["decoded"].append(own.decode(out["ids"][-1]))
        return pd.DataFrame(out, dtype=object)

    return encode


def decoder(model: bytes) -> Callable[[Column | str], Column]:
    """A function from encoded ids back to text, as the library decodes them; NULL gives an empty text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        own = codec(model)
        return pd.Series([own.decode(x or b"") for x in ids], dtype=object)

    return decode
