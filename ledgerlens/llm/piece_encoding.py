"""SentencePiece ids of whole texts, each piece with its place in the original text, and their decoding.

The library merges pieces on a normalised copy of a text, where characters may have been rewritten and
spaces marked. The same normalisation is done here with a record of where every byte comes from: at each
place the longest prefix that the model's compiled character map knows is replaced, anything else is
copied. Pieces cover the normalised text without gaps, so their lengths and that record lead back to the
original bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_DOCUMENTS = 256
SPACE_MARK = "▁".encode()
OUTPUTS = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>", "packed_ids": "binary", "decoded": "string"}


def normaliser_settings(spec: bytes) -> dict[int, int | bytes]:
    """The fields of a serialised normaliser description (a protocol buffer of numbers and strings)."""
    fields, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = spec[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(spec):
        key = number()
        value = number()
        if key & 7 == 2:
            value, at = spec[at : at + value], at + value
        fields[key >> 3] = value
    return fields


class CharacterMap:
    """A model's normalisation, with the origin of every byte that it puts out."""

    def __init__(self, spec: bytes):
        settings = normaliser_settings(spec)
        compiled = settings.get(2, b"")
        self.dummy_prefix = bool(settings.get(3, 1))
        self.trim_spaces = bool(settings.get(4, 1))
        self.space = SPACE_MARK if settings.get(5, 1) else b" "
        # The map is the size of a double-array trie, the trie, and zero-ended replacements.
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size :]
        first = bytes(byte for byte in range(256) if self.trie and self.step(self.root(), byte) is not None)
        self.may_match = re.compile(b"[" + re.escape(first) + b"]") if first else None

    @staticmethod
    def children(place: int, unit: int) -> int:
        """Where the children of the trie's entry ``unit`` at ``place`` are laid out from."""
        return place ^ ((unit >> 10) << ((unit & 512) >> 6))

    def root(self) -> int:
        return self.children(0, self.trie[0])

    def step(self, base: int, byte: int) -> int | None:
        """The place reached from a node by one byte, if any key goes on with it."""
        place = base ^ byte
        return place if place < len(self.trie) and self.trie[place] & 0x800000FF == byte else None

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key of the map that ``text`` has at ``at``."""
        base, found = self.root(), None
        for length, byte in enumerate(text[at : at + 64], 1):
            place = self.step(base, byte)
            if place is None:
                break
            unit = self.trie[place]
            base = self.children(place, unit)
            if unit >> 8 & 1:
                found = length, self.trie[base] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])]

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte of ``text`` it came from."""
        if not text:
            return b"", np.zeros(1, dtype=np.int32)
        parts, origins, copied, at = [], [], 0, 0
        while self.may_match and (match := self.may_match.search(text, at)):
            found = self.longest_prefix(text, match.start())
            at = match.start() + (found[0] if found else 1)
            if found:
                parts += [text[copied : match.start()], found[1]]
                origins += [np.arange(copied, match.start()), np.full(len(found[1]), match.start())]
                copied = at
        data = np.frombuffer(b"".join([*parts, text[copied:]]), dtype=np.uint8)
        origin = np.concatenate([*origins, np.arange(copied, len(text) + 1)]).astype(np.int32)
        spaces = data == 0x20
        if self.trim_spaces:
            kept = ~spaces
            kept[1:] |= ~spaces[:-1]
            last = np.flatnonzero(~spaces)[-1:] + 1
            kept[last[0] if len(last) else 0 :] = False
            end = origin[last[0]] if len(last) else len(text)
            data, spaces, origin = data[kept], spaces[kept], np.append(origin[:-1][kept], end).astype(np.int32)
            if len(data) == 0:
                return b"", origin
        if self.dummy_prefix:
            data, spaces, origin = np.append(np.uint8(0x20), data), np.append(True, spaces), np.append(origin[:1], origin)
        widths = np.append(np.where(spaces, len(self.space), 1), 1)
        return data.tobytes().replace(b" ", self.space), np.repeat(origin, widths)


class PieceEncoder:
    """One model's encoder and decoder."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.map = CharacterMap(sentencepiece.SentencePieceNormalizer(model_proto=model).serialized_normalizer_spec())
        ids = range(self.processor.get_piece_size())
        if not any(map(self.processor.is_byte, ids)):
            raise ValueError("the model has no byte pieces, so unknown characters have no ids of their own")
        # Bytes of normalised text that each id covers.
        self.widths = np.array(
            [
                0 if self.processor.is_control(i) else 1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).encode())
                for i in ids
            ],
            dtype=np.int64,
        )

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, begin and end ids included, and the byte each piece starts at, with the
        last one's end."""
        found = []
        for text, ids in zip(texts, self.processor.encode_as_numpy(texts, add_bos=True, add_eos=True, num_threads=1)):
            _, origin = self.map.normalise(text.encode())
            edges = np.append(0, np.cumsum(self.widths[ids]))
            if edges[-1] != len(origin) - 1:
                raise ValueError("the pieces don't cover the normalised text")
            found.append((ids, origin[edges]))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text that the library decodes ids to; none give an empty text."""
        return self.processor.decode(ids.tolist()) if len(ids) else ""


@lru_cache(maxsize=1)
def shared_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(model)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values), pa.int32()))


def _output(name: str, encoder: PieceEncoder, rows: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    if name == "packed_ids":
        return pa.array([ids.astype("<u4").tobytes() for ids, _ in rows], pa.binary())
    if name == "decoded":
        return pa.array([encoder.decode(ids) for ids, _ in rows], pa.string())
    return _lists([{"ids": ids, "starts": edges[:-1], "ends": edges[1:]}[name] for ids, edges in rows])


def encode_texts(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    outputs: tuple[str, ...] = ("ids", "starts", "ends"),
) -> DataFrame:
    """Return ``doc_id`` and ``outputs``: by default every text's ids and the UTF-8 bytes of the text each stands for.

    ``packed_ids`` has the ids as little-endian unsigned 32-bit integers, and ``decoded`` the text that the
    library decodes them to. Decoding here spares the ids a way to other Python workers and back.

    ``model_path`` is a sentencepiece model with byte pieces that the calling process can read; tasks get
    its content. The ids are those of the library, with begin and end ids and without sampling. Those two
    ids, and the space that many models put in front, stand for no bytes. A character without a piece of
    its own is one id a byte. Where the model rewrites a character and several ids share it, the last one
    stands for its bytes and the others for none.

    A null text is empty and has only the begin and end ids. Rows are kept one for one, also with null or
    repeated ids.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        for batch in batches:
            for begin in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(begin, SLICE_DOCUMENTS)
                rows = encoder.encode(part.column(1).to_pylist())
                columns = [_output(name, encoder, rows) for name in outputs]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", *outputs])

    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, ", ".join([f"doc_id {id_type}", *(f"{name} {OUTPUTS[name]}" for name in outputs)]))


def decode_ids(model_path: str):
    """A function of an ``array<int>`` column of ids that gives the text the library decodes them to.
    Null gives null, no ids give an empty text."""
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(model)
        for ids in batches:
            # One row's ids at a time become Python numbers, which take nine times the space.
            yield pa.array([encoder.decode(row.values.to_numpy()) if row.is_valid else None for row in ids], pa.string())

    return F.arrow_udf(decode, "string")
