"""Benchmark passages in training texts, found with suffix arrays.

Each batch of training texts is a shard with a suffix array of its words. Every window of a benchmark
item that the shard may hold is looked up in it by binary search, which gives the longest verbatim
match and all places where the window occurs. The array has only stretches of words that items use and
in which a window may begin. A large benchmark is matched in blocks, and what they find in a text is
merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import NOT_ALPHANUMERIC, TextRun, text_runs, window_hashes
from ledgerlens.llm.worker_memory import releasing

WINDOW_WORDS = 10
BLOCK_BYTES = 4 << 20
PASSAGE = pa.struct([("item", pa.int64()), ("start", pa.int64()), ("words", pa.int64())])
MATCH_TYPE = (
    "struct<n_words: long, n_hit: long, longest: long, items: array<long>, passages: array<struct<item: long, start: long, words: long>>>"
)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` words, by prefix doubling."""
    order = np.argsort(words, kind="stable")
    rank = np.empty(len(words), dtype=np.int64)
    length = 1

    def ranked(keys: np.ndarray) -> int:
        step = np.concatenate([[0], np.cumsum(keys[order[1:]] != keys[order[:-1]])])
        rank[order] = step + 1
        return int(step[-1]) + 1

    kinds = ranked(words.astype(np.int64)) if len(words) else 0
    while length < depth and kinds < len(words):
        follows = np.zeros(len(words), dtype=np.int64)
        follows[: len(words) - length] = rank[length:]
        keys = rank * (len(words) + 1) + follows
        order = np.argsort(keys, kind="stable")
        kinds = ranked(keys)
        length *= 2
    return order


class BenchmarkIndex:
    """A block of benchmark items as numbered words, with their distinct windows and who has them."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        texts = pa.array([text for _, text in items], pa.large_string())
        hashed = [
            (items[row + i][0], words[run.first[i] : run.first[i + 1]])
            for row, run in text_runs(texts, NOT_ALPHANUMERIC)
            for words in [run.word_hashes(fold_case=True)]
            for i in range(len(run))
        ]
        hashed = [(item, words) for item, words in hashed if len(words)]
        # All items in one array; a 0 ends each, so that no match runs on.
        hashes = np.concatenate([np.append(words, np.uint64(0)) for _, words in hashed]) if hashed else np.zeros(1, np.uint64)
        lengths = np.array([len(words) for _, words in hashed], dtype=np.int64)
        ends = np.cumsum(lengths + 1) - 1
        inside = np.ones(len(hashes), dtype=bool)
        inside[ends if hashed else 0] = False
        self.vocabulary = np.unique(hashes[inside])
        self.words = np.where(inside, np.searchsorted(self.vocabulary, hashes) + 1, 0)
        self.longest = int(lengths.max(initial=0))
        # A window's length by its first word; 0 where none begins.
        size = np.zeros(len(hashes), dtype=np.int64)
        if hashed:
            own = np.repeat(np.minimum(lengths, window), lengths + 1)
            size = np.where(np.arange(len(hashes)) + own <= np.repeat(ends, lengths + 1), own, 0)
        # In the order of the suffixes, equal windows are neighbours.
        order = suffix_array(self.words, max(window, self.longest))
        order = order[size[order] > 0]
        same = size[order[1:]] == size[order[:-1]]
        same &= self.common_length(self.words, order[1:], order[:-1], size[order[1:]]) == size[order[1:]]
        first = np.flatnonzero(np.append(True, ~same)[: len(order)])
        self.starts = np.minimum.reduceat(order, first) if len(first) else order
        self.sizes = size[self.starts]
        # All places of window i are suffixes[bounds[i]:bounds[i + 1]], in order of how the items go on.
        self.suffixes, self.bounds = order, np.append(first, len(order))
        # The items of window i are owners[owned[i]:owned[i + 1]].
        owner = np.repeat(np.array([item for item, _ in hashed], dtype=np.int64), lengths + 1)
        of_window = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        pairs = np.lexsort((owner[order], of_window)) if len(order) else order
        of_window, owner = of_window[pairs], owner[order][pairs] if len(order) else order
        new = np.append(True, (of_window[1:] != of_window[:-1]) | (owner[1:] != owner[:-1]))[: len(owner)]
        self.owners = owner[new]
        self.owned = np.searchsorted(of_window[new], np.arange(len(first) + 1))
        # Windows by hash, to tell quickly which of them a text can have.
        keys = np.zeros(len(self.starts), dtype=np.uint64)
        for length in np.unique(self.sizes):
            some = np.flatnonzero(self.sizes == length)
            keys[some] = window_hashes(hashes, self.starts[some], int(length)) + np.uint64(length)
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        # Flags by the last bits of a key: most words of a text are ruled out without a search.
        self.flags = np.zeros(1 << (4 * len(keys)).bit_length(), dtype=bool)
        self.flags[keys & np.uint64(len(self.flags) - 1)] = True

    def candidates(self, run: TextRun, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of the texts at which a window may begin, and the windows that may occur, by their hashes."""
        places, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for length in np.unique(self.sizes).tolist():
            at = run.windows(length)
            keys = window_hashes(hashes, at, length) + np.uint64(length)
            flagged = self.flags[keys & np.uint64(len(self.flags) - 1)]
            at, keys = at[flagged], keys[flagged]
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            places.append(at[high > low])
            for step in range(int((high - low).max(initial=0))):
                windows.append(self.by_key[(low + step)[high - low > step]])
        return np.unique(np.concatenate(places)), np.unique(np.concatenate(windows))

    def common_length(self, shard: np.ndarray, at: np.ndarray, start: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words that the shard from ``at`` on and the items from ``start`` on have in common."""
        length = np.zeros(len(at), dtype=np.int64)
        active = np.arange(len(at))
        while len(active):
            active = active[(length[active] < most[active]) & (at[active] + length[active] < len(shard))]
            ours = self.words[start[active] + length[active]]
            active = active[(ours == shard[at[active] + length[active]]) & (ours != 0)]
            length[active] += 1
        return length

    def longest_match(self, shard: np.ndarray, at: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Most words that the shard from ``at`` on and an item from a place of the window on have in common.

        A binary search for the shard's words among the window's places passes both neighbours, and one of
        them has the longest match.
        """
        low, high = self.bounds[windows], self.bounds[windows + 1]
        best = np.zeros(len(at), dtype=np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            here, start = at[open_], self.suffixes[middle]
            length = self.common_length(shard, here, start, np.full(len(here), self.longest))
            best[open_] = np.maximum(best[open_], length)
            theirs = np.where(here + length < len(shard), shard[np.minimum(here + length, len(shard) - 1)], 0)
            right = self.words[start + length] < theirs
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return best

    def bound(self, shard: np.ndarray, order: np.ndarray, windows: np.ndarray, after: bool) -> np.ndarray:
        """Binary search of windows: the first place of each in the suffix array, or the one after its last."""
        low = np.zeros(len(windows), dtype=np.int64)
        high = np.full(len(windows), len(order), dtype=np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, start, size = order[middle], self.starts[windows[open_]], self.sizes[windows[open_]]
            length = self.common_length(shard, at, start, size)
            theirs = np.where(at + length < len(shard), shard[np.minimum(at + length, len(shard) - 1)], -1)
            ours = self.words[start + np.minimum(length, size - 1)]
            right = np.where(length == size, after, theirs < ours)
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low


def join_passages(passages: np.ndarray) -> np.ndarray:
    """Rows of (first word, word after the last, item), those of one item that overlap made one."""
    if not len(passages):
        return passages
    passages = passages[np.lexsort((passages[:, 0], passages[:, 2]))]
    # Every item has a stretch of numbers to itself, so that the furthest end so far is its own.
    shift = np.append(0, np.cumsum(np.diff(passages[:, 2]) != 0)) * int(passages[:, 1].max())
    reached = np.maximum.accumulate(passages[:, 1] + shift)
    new = np.flatnonzero(np.append(True, passages[1:, 0] + shift[1:] >= reached[:-1]))
    ends = reached[np.append(new[1:], len(passages)) - 1] - shift[new]
    return np.stack([passages[new, 0], ends, passages[new, 2]], axis=1)


def _search(run: TextRun, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """What the texts of one shard have of one block: its passages as in :func:`join_passages`, and each
    text's longest match. Words count from the shard's first."""
    counts = run.word_counts()
    longest = np.zeros(len(run), dtype=np.int64)
    nothing = np.zeros((0, 3), dtype=np.int64), longest
    if not len(index.starts) or not len(run.starts):
        return nothing
    hashes = run.word_hashes(fold_case=True)
    places, windows = index.candidates(run, hashes)
    if not len(places):
        return nothing
    number = np.searchsorted(index.vocabulary, hashes)
    number = np.where(index.vocabulary[np.minimum(number, len(index.vocabulary) - 1)] == hashes, number + 1, 0)
    # Runs of known words within one text in which a window may begin.
    text = np.repeat(np.arange(len(run)), counts)
    breaks = np.flatnonzero((np.diff(text) != 0) | (number[1:] == 0) | (number[:-1] == 0)) + 1
    begins, ends = np.append(0, breaks), np.append(breaks, len(number))
    keep = (number[begins] > 0) & (np.searchsorted(places, ends) > np.searchsorted(places, begins))
    begins, ends = begins[keep], ends[keep]
    if not len(begins):
        return nothing
    # The shard: those runs one after the other, a 0 after each; place gives back the word in the texts.
    lengths = ends - begins + 1
    place = np.arange(lengths.sum()) + np.repeat(begins - np.append(0, np.cumsum(lengths)[:-1]), lengths)
    shard = np.where(place < np.repeat(ends, lengths), number[np.minimum(place, len(number) - 1)], 0)
    order = suffix_array(shard, max(index.longest, 1))
    low, high = index.bound(shard, order, windows, False), index.bound(shard, order, windows, True)
    times = high - low
    if not times.sum():
        return nothing
    window = np.repeat(windows, times)
    at = order[np.arange(times.sum()) + np.repeat(low - np.append(0, np.cumsum(times)[:-1]), times)]
    np.maximum.at(longest, text[place[at]], index.longest_match(shard, at, window))
    # Every hit once for each item that has the window.
    owners = index.owned[window + 1] - index.owned[window]
    hit = np.repeat(np.arange(len(at)), owners)
    item = index.owners[np.arange(len(hit)) + np.repeat(index.owned[window] - np.append(0, np.cumsum(owners)[:-1]), owners)]
    start = place[at][hit]
    return join_passages(np.stack([start, start + index.sizes[window][hit], item], axis=1)), longest


def covered_words(spans: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of every text inside at least one span; text i has the words from first[i] to first[i + 1]."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reached = np.append(0, np.maximum.accumulate(spans[:, 1]))[: len(spans)]
    new = np.maximum(0, spans[:, 1] - np.maximum(spans[:, 0], reached))
    text = np.searchsorted(first, spans[:, 0], side="right") - 1
    return np.bincount(text, weights=new, minlength=len(first) - 1).astype(np.int64)


def match_texts(texts: pa.Array, blocks: Iterable[BenchmarkIndex]) -> pa.Array:
    """The match of every text with the items of all blocks, of which one at a time is held."""
    first = np.zeros(len(texts) + 1, dtype=np.int64)
    passages = [np.zeros((0, 3), np.int64)]
    longest = np.zeros(len(texts), dtype=np.int64)
    for index in blocks:
        for row, run in text_runs(texts, NOT_ALPHANUMERIC):
            first[row + 1 : row + len(run) + 1] = first[row] + run.first[1:]
            hits, reach = _search(run, index)
            passages.append(hits + [first[row], first[row], 0])
            longest[row : row + len(run)] = np.maximum(longest[row : row + len(run)], reach)
    joined = join_passages(np.concatenate(passages))
    text = np.searchsorted(first, joined[:, 0], side="right") - 1
    order = np.argsort(text, kind="stable")
    joined, text = joined[order], text[order]
    start, end, item = joined.T

    def by_text(text: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), values)

    pairs = np.unique(np.stack([text, item], axis=1), axis=0)
    fields = [pa.array(values) for values in (item, start - first[text], end - start)]
    columns = {
        "n_words": pa.array(np.diff(first)),
        "n_hit": pa.array(covered_words(joined[:, :2], first)),
        "longest": pa.array(longest),
        "items": by_text(pairs[:, 0], pa.array(pairs[:, 1])),
        "passages": by_text(text, pa.StructArray.from_arrays(fields, fields=list(PASSAGE))),
    }
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def item_blocks(items: Iterable[tuple[int, str]], most_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of at most so many bytes of text; a longer item is a block by itself."""
    block, size = [], 0
    for item, text in items:
        length = len(text.encode())
        if block and size + length > most_bytes:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += length
    if block:
        yield block


def _read(block: Broadcast) -> BenchmarkIndex:
    """A block read anew from the worker's disk; ``value`` would keep every block in memory."""
    path = getattr(block, "_path", None)
    return block.load_from_path(path) if path else block.value


def _matcher(blocks: list[Broadcast]):
    @releasing
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield match_texts(texts, (block.value for block in blocks) if len(blocks) == 1 else map(_read, blocks))

    return F.arrow_udf(match, MATCH_TYPE).asNondeterministic()


def benchmark_matches(
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """A function from a text column to its match with the benchmark items.

    The match has ``n_words``, ``n_hit`` (words inside a window of an item), ``longest`` (words of the
    longest verbatim match that begins with a window), ``items`` (distinct ids of the items found) and
    ``passages``: for each item, the ``start`` (from 0) and number of ``words`` of every stretch of the
    text that overlapping windows of the item cover.
    Words are runs of ASCII digits and letters and of non-ASCII characters; A-Z reads as a-z. A window
    is ``window`` consecutive words of an item, or the whole item if it has fewer. Null and empty texts
    have no words and no hits; items without words or id are never found.

    The items are sent to every executor in blocks of ``block_bytes`` of text. The driver and each task
    hold one block at a time, so the benchmark may have any size; a text's match covers all blocks.
    """
    items = benchmark.select(F.col(id_column).cast("long"), F.col(text_column)).where(
        F.col(id_column).isNotNull() & F.col(text_column).isNotNull()
    )
    context = benchmark.sparkSession.sparkContext
    blocks = [context.broadcast(BenchmarkIndex(block, window)) for block in item_blocks(items.toLocalIterator(), block_bytes)]
    return _matcher(blocks or [context.broadcast(BenchmarkIndex([], window))])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, text_column: str = "text") -> DataFrame:
    """The documents without a window of a benchmark item, all columns as they were."""
    match: Column = benchmark_matches(benchmark, window)(F.col(text_column))
    return docs.where(match["n_hit"] == 0)
