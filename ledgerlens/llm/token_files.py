"""Token ids of a corpus in bit-packed blocks, and their reader.

A file set is a Parquet folder with one row a block. A block holds the ids of consecutive documents,
each id in as many bits as the vocabulary needs, first bit first:

- ``shard``, ``block``: place in the corpus; shards and blocks within them follow the document ids;
- ``first_id``: ids of the shard before this block, ``n_ids``: ids in the block;
- ``doc_ids``, ``doc_ends``: the documents and where each ends, counted in ids from the block's start;
- ``bits``: bits an id, ``packed``: the ids.

Parquet gives atomic commits from many executors on any store, and statistics on ``shard`` and
``block`` that let a reader skip to the block it wants.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.worker_memory import releasing

BLOCK_IDS = 1 << 20
SLICE_BYTES = 2 << 20
CACHED_PIECES = 3 << 17
BLOCK_SCHEMA = (
    "shard int, block int, first_id long, n_ids long, doc_ids array<long>, doc_ends array<long>, bits int, packed binary"
)
# Bytes that end no white space. Some non-ASCII letters share the last byte of a non-ASCII space and don't count.
WORD_END = np.ones(256, dtype=bool)
WORD_END[:0x21] = False
WORD_END[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False
WORD_START = np.isin(np.arange(256), list(b" \n"))


def _token_borders() -> np.ndarray:
    """For each pair of adjacent bytes, as one number, whether no token of a byte-level tokenizer spans them.

    Texts may be encoded between these places, and equal pieces only once. Tokens hold letters, digits or
    other characters, after at most a space; an apostrophe may go with the letters that follow it.
    """
    place = np.arange(256)
    letters = np.isin(place, list(string.ascii_letters.encode()))
    digits = np.isin(place, list(string.digits.encode()))
    marks = np.isin(place, list(string.punctuation.encode()))
    borders = np.outer(WORD_END, WORD_START) | np.outer(letters, digits | marks) | np.outer(digits, letters | marks)
    borders |= np.outer(marks, digits) | np.outer(marks & (place != ord("'")), letters)
    return borders.ravel()


TOKEN_BORDERS = _token_borders()


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold the ids 0 .. vocabulary - 1."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack unsigned ids into ``bits`` bits each, highest bit first."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    out = np.empty((len(ids), bits), dtype=np.uint8)
    for bit in range(bits):
        out[:, bit] = (ids >> np.uint32(bits - 1 - bit)) & np.uint32(1)
    return np.packbits(out).tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids number ``start`` to ``end`` of a block, without reading the others."""
    if bits == 16:
        return np.frombuffer(packed, dtype=">u2", count=end - start, offset=2 * start).astype("<u4")
    begin = start * bits
    part = np.frombuffer(packed, dtype=np.uint8)[begin // 8 : (end * bits + 7) // 8]
    flags = np.unpackbits(part)[begin % 8 :][: (end - start) * bits].reshape(-1, bits)
    ids = np.zeros(end - start, dtype="<u4")
    for bit in range(bits):
        ids = (ids << np.uint32(1)) | flags[:, bit]
    return ids


class PieceEncoder:
    """Encodes texts with a byte-level tokenizer, remembering the pieces they are made of."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Bytes that each id stands for; a byte-level vocabulary writes a byte as one character.
        sizes = np.zeros(self.tokenizer.get_vocab_size(), dtype=np.int64)
        for token, place in self.tokenizer.get_vocab().items():
            sizes[place] = len(token)
        self.sizes = sizes
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: pa.LargeStringArray, whole: set[str]) -> None:
        """Encode distinct pieces not known yet; those in ``whole`` may hold special tokens."""
        _, offsets, data = pieces.buffers()
        offsets, data = np.frombuffer(offsets, dtype=np.int64)[: len(pieces) + 1], np.frombuffer(data, dtype=np.uint8)
        # Pieces from a space or line end to a word's end can stand in one text; the ids' bytes tell them apart.
        join = WORD_START[data[offsets[:-1]]] & WORD_END[data[offsets[1:] - 1]]
        if whole:
            join &= ~pc.is_in(pieces, value_set=pa.array(whole, pa.large_string())).to_numpy(zero_copy_only=False)
        joined, single = pieces.filter(pa.array(join)), pieces.filter(pa.array(~join)).to_pylist()
        names = joined.to_numpy(zero_copy_only=False).tolist()
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(names)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)
        ends = np.append(0, 4 * (np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1))
        packed = pa.Array.from_buffers(pa.large_binary(), len(joined), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
        self.known.update(zip(names, packed.to_numpy(zero_copy_only=False)))
        for piece, encoding in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self.known[piece] = np.array(encoding.ids, dtype="<u4").tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids end. No text may be null."""
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        breaks = np.flatnonzero(TOKEN_BORDERS[data[:-1].astype(np.uint16) << 8 | data[1:]]) + 1
        whole = set()
        for token in self.special:
            for row in np.flatnonzero(pc.match_substring(texts, token).to_numpy(zero_copy_only=False)):
                breaks = breaks[(breaks <= offsets[row]) | (breaks >= offsets[row + 1])]
                whole.add(texts[row].as_py())
        edges = np.sort(np.concatenate([offsets, breaks]), kind="stable")
        edges = edges[np.append(True, edges[1:] > edges[:-1])]
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))]
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            # Frequent pieces are in nearly every slice, so this one's are worth keeping.
            self.known = {piece: self.known[piece] for piece in distinct if piece in self.known}
        new = [place for place, piece in enumerate(distinct) if piece not in self.known]
        if new:
            self.learn(pieces.dictionary.take(pa.array(new)), whole)
        packed = pa.array([self.known[piece] for piece in distinct], pa.large_binary()).take(pieces.indices)
        _, ends, ids = packed.buffers()
        ends = np.frombuffer(ends, dtype=np.int64)[: len(packed) + 1] // 4 if len(packed) else np.zeros(1, dtype=np.int64)
        ids = np.frombuffer(ids or b"", dtype="<u4")[: ends[-1]]
        return ids, ends[np.searchsorted(edges, offsets[1:])]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(tokenizer_json)


def slice_starts(texts: pa.Array) -> np.ndarray:
    """First rows of slices of about ``SLICE_BYTES`` of text; a long text ends its slice."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1))


def _block_writer(tokenizer_json: str, end_id: int, bits: int) -> Callable:
    def block_row(at: list[int], parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([ids for _, ids, _ in parts])
        sizes = np.concatenate([np.diff(ends, prepend=0) for _, _, ends in parts])
        shard, block, first = at
        at[1:] = [block + 1, first + len(ids)]
        documents = pa.array([0, len(sizes)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([shard], pa.int32()),
                pa.array([block], pa.int32()),
                pa.array([first], pa.int64()),
                pa.array([len(ids)], pa.int64()),
                pa.ListArray.from_arrays(documents, pa.concat_arrays([doc_ids for doc_ids, _, _ in parts])),
                pa.ListArray.from_arrays(documents, pa.array(np.cumsum(sizes))),
                pa.array([bits], pa.int32()),
                pa.array([pack_ids(ids, bits)], pa.binary()),
            ],
            names=["shard", "block", "first_id", "n_ids", "doc_ids", "doc_ends", "bits", "packed"],
        )

    @releasing
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        at = [TaskContext.get().partitionId(), 0, 0]
        parts, size = [], 0
        for batch in batches:
            starts = slice_starts(batch.column(1)).tolist()
            for begin, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(begin, end - begin)
                ids, ends = encoder.encode(part.column(1))
                ids = np.insert(ids, ends, end_id)
                parts.append((part.column(0), ids, ends + np.arange(1, len(ends) + 1)))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block_row(at, parts)
                    parts, size = [], 0
        if parts:
            yield block_row(at, parts)
        # The worker lives on; what later stages need is memory.
        encoder.known.clear()

    return write


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: list[Column] | None = None,
) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending order of the document id, or of
    the columns ``order`` of ``docs``.

    ``tokenizer_path`` names a tokenizers JSON file with byte-level pieces that the calling process
    can read. A null text is empty and gives the end id alone. Null ids come first; rows that share an
    id are all written, ordered by text. ``folder`` must not exist.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    bits = bits_for(Tokenizer.from_str(tokenizer_json).get_vocab_size())
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.struct(*(order or [F.col(id_column).cast("long")])).alias("order"),
    )
    ordered = rows.repartitionByRange("order").sortWithinPartitions("order", "text").select("doc_id", "text")
    blocks = ordered.mapInArrow(_block_writer(tokenizer_json, end_id, bits), BLOCK_SCHEMA)
    blocks.write.mode("errorifexists").parquet(folder)


def _per_document(value_of: Callable[[np.ndarray], object], value_type: pa.DataType) -> Callable:
    @releasing
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = row["doc_ends"]
                starts = [0, *ends[:-1]]
                values = [value_of(unpack_ids(row["packed"], row["bits"], a, b)) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([row["start"] + a for a in starts], pa.int64()),
                        pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
                        pa.array(values, value_type),
                    ],
                    names=["doc_id", "start", "n_tokens", "value"],
                )

    return read


def _placed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The blocks with ``start``, the number of ids before each in the whole corpus."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    # One row a shard, which is one a writing task: small enough for one window and to be sent to all readers.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("shard_ids").over(before), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "shard").select(
        (F.col("offset") + F.col("first_id")).alias("start"), "doc_ids", "doc_ends", "bits", "packed"
    )


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a file set."""
    read = _per_document(lambda ids: ids.astype(np.int32), pa.list_(pa.int32()))
    return _placed_blocks(spark, folder).mapInArrow(read, "doc_id long, start long, n_tokens long, value array<int>").withColumnRenamed("value", "ids")


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: each document's ids read back and checksummed as
    little-endian unsigned 32-bit integers."""
    read = _per_document(lambda ids: zlib.crc32(ids.tobytes()), pa.int64())
    return _placed_blocks(spark, folder).mapInArrow(read, "doc_id long, start long, n_tokens long, value long").withColumnRenamed("value", "ids_crc32")
