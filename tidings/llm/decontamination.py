"""Finding benchmark passages in documents, small edits included.

If a passage of n characters appears in a text with at most e edits, the two
share at least n + 1 - q - q * e of their character q-grams, and all of those
lie within e diagonals of each other (a diagonal is the position in the text
less that in the passage). So the shared q-grams are counted in overlapping
bands of diagonals. Bands that reach the bound are kept, and a banded alignment
verifies that the passage is really there within the budget.

Repetitive text shares the same few q-grams everywhere. Very common q-grams are
left out of the count, and the bound of each item is lower by as many as it has
itself. An item of which too little is left is compared by windows of the text
that hold enough of its q-grams, wherever in the item they are. Short items
must occur unchanged and as whole words.

Texts are compared as UTF-8 bytes with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.texts import lowered, text_function

Q = 12
#: Edits allowed for each byte of a passage.
EDIT_RATE = 0.05
#: Items shorter than this must occur without edits, as whole words.
EXACT_BYTES = 40
#: Even shorter ones occur by chance and aren't searched for.
MIN_BYTES = 20
#: Places in the benchmark from which a q-gram is too common to be counted.
COMMON = 1000
#: Pairs of places in text and benchmark that are counted at a time.
PAIRS = 1 << 21
#: Benchmark text that is searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BITS = 22


def grams(text: bytes) -> np.ndarray:
    """A 64-bit hash of every q-gram of a text, by position."""
    raw = np.frombuffer(text, np.uint8)
    if len(raw) < Q:
        return np.empty(0, np.uint64)
    # Q = 8 + 4 bytes: both parts are read as integers at every position.
    n = len(raw) - Q + 1
    head = np.ndarray((n,), "<u8", text, strides=(1,))
    tail = np.ndarray((n,), "<u4", text, offset=8, strides=(1,))
    return (head ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F))) * _FACTOR


def edits_within(passage: bytes, text: bytes, first: int, last: int, budget: int) -> tuple[int, int] | None:
    """Edits and end of the best alignment on the diagonals ``first`` to ``last``.

    The passage may start and end anywhere in the band. None if it takes more
    than ``budget`` edits.
    """
    width = last - first + 1
    row = np.arange(width)
    padded = np.full(len(passage) + width, 256, np.int16)  # 256 matches no byte
    low, high = max(0, first), min(len(text), first + len(padded))
    if low < high:
        padded[low - first : high - first] = np.frombuffer(text[low:high], np.uint8)
    cost = np.zeros(width, np.int64)
    for k, byte in enumerate(passage):
        cost = cost + (padded[k : k + width] != byte)
        above = np.append(previous[1:], len(passage)) + 1 if k else np.full(width, len(passage))
        cost = np.minimum(cost, above)
        cost = np.minimum.accumulate(cost - row) + row  # bytes of the text that the passage lacks
        if cost.min() > budget:
            return None
        previous = cost
    best = int(cost.argmin())
    return int(cost[best]), first + best + len(passage)


def whole_words_at(passage: bytes, text: bytes) -> int | None:
    """The end of the first occurrence of the passage with no letter or digit beside it."""
    def joined(place: int) -> bool:
        return 0 <= place < len(text) and (text[place] > 127 or text[place : place + 1].isalnum())

    at = text.find(passage)
    while at >= 0:
        if not (joined(at - 1) and joined(at)) and not (joined(at + len(passage) - 1) and joined(at + len(passage))):
            return at + len(passage)
        at = text.find(passage, at + 1)
    return None


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item, raw) for item, text in items if len(raw := lowered(text)) >= MIN_BYTES]
        lengths = np.array([len(raw) for _, raw in self.items], np.int64)
        self.budgets = np.where(lengths < EXACT_BYTES, 0, (lengths * EDIT_RATE).astype(np.int64))
        self.bounds = lengths + 1 - Q - Q * self.budgets
        hashes = [grams(raw) for _, raw in self.items]
        every = np.concatenate([*hashes, np.empty(0, np.uint64)])
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        at = np.concatenate([*(np.arange(len(h)) for h in hashes), np.empty(0, np.int64)]).astype(np.int64)
        _, which, places = np.unique(every, return_inverse=True, return_counts=True)
        common = places[which] >= COMMON
        self.counted = self.bounds - np.bincount(item[common], minlength=len(hashes))
        #: Items with too few q-grams that can be counted, and all q-grams of each.
        self.repetitive = {int(k): np.unique(hashes[k]) for k in np.flatnonzero(self.counted < 1)}
        counted = ~common & (self.counted[item] > 0)
        order = np.flatnonzero(counted)[np.argsort(every[counted], kind="stable")]
        self.hashes, self.item, self.at = every[order], item[order], at[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[self.hashes >> np.uint64(64 - _BITS)] = True

    def _bands(self, hashes: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
        """Items and diagonals, from first to last, that share enough q-grams with a text."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        many = np.searchsorted(self.hashes, hashes[at], "right") - low
        at, low, many = (values[many > 0] for values in (at, low, many))
        widest = size * 2 + 2
        keys, shared = np.empty(0, np.int64), np.empty(0, np.int64)
        parts = np.cumsum(many) // PAIRS
        for part in np.unique(parts):
            chosen = slice(*np.searchsorted(parts, [part, part + 1]))
            n = many[chosen]
            # Every occurrence of a shared q-gram: its item and its diagonal.
            entry = np.repeat(low[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
            item = self.item[entry]
            diagonal = np.repeat(at[chosen], n) - self.at[entry]
            # Bands are twice as wide as the spread of diagonals and overlap by half.
            band = (diagonal + size) // (self.budgets[item] + 1)
            found, times = np.unique(np.concatenate([item * widest + band, item * widest + np.maximum(band - 1, 0)]),
                                     return_counts=True)
            keys, where = np.unique(np.concatenate([keys, found]), return_inverse=True)
            shared = np.bincount(where, np.concatenate([shared, times]), len(keys)).astype(np.int64)
        for key in keys[shared >= self.counted[keys // widest]]:
            which, start = int(key // widest), int(key % widest)
            step = int(self.budgets[which]) + 1
            yield which, start * step - size, start * step - size + 2 * step - 1

    def _windows(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """The same for repetitive items, by the number of their q-grams in windows of the text."""
        for which, own in self.repetitive.items():
            held = np.concatenate([[0], np.cumsum(np.isin(hashes, own))])
            if held[-1] < self.bounds[which]:
                continue
            step = int(self.budgets[which]) + 1
            starts = np.arange(0, len(hashes), step)
            ends = np.minimum(starts + len(self.items[which][1]) + 2 * step, len(hashes))
            for start in starts[held[ends] - held[starts] >= self.bounds[which]].tolist():
                yield which, start, start + step - 1

    def search(self, text: str | None) -> list[dict[str, int]]:
        """The best match of every item that the text contains within its budget."""
        raw = lowered(text)
        hashes = grams(raw)
        found: dict[int, dict[str, int]] = {}
        compared = set()  # repetitive text has the same stretch again and again
        for which, first, last in chain(self._bands(hashes, len(raw)), self._windows(hashes)):
            if which in found and not found[which]["edits"]:
                continue
            (name, passage), budget = self.items[which], int(self.budgets[which])
            stretch = which, min(first - budget, 0), raw[max(0, first - budget) : last + budget + 1 + len(passage)]
            if stretch in compared:
                continue
            compared.add(stretch)
            if len(passage) < EXACT_BYTES:
                end = whole_words_at(passage, raw)
                match = end and (0, end)
            else:
                match = edits_within(passage, raw, first - budget, last + budget, budget)
            if match and (which not in found or match[0] < found[which]["edits"]):
                found[which] = {"item_id": name, "edits": match[0], "end_byte": match[1]}
        return list(found.values())


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size, fetched one after the other."""
    block, size = [], 0
    for row in benchmark.where(F.length(text) > 0).select(item, text).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def passage_columns(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> list[Callable[..., Column]]:
    """Column functions that list the benchmark items in a text, one for each block of items.

    Items are null-safe: those without a text or shorter than ``MIN_BYTES`` are
    never found. Tasks index the items themselves; the driver holds only their texts.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("end_byte", pa.int64())]))
    return [text_function("array<struct<item_id: long, edits: int, end_byte: long>>", kind,
                          lambda block=block: PassageIndex(block).search)
            for block in _blocks(benchmark, item, text)]


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it: key, ``item_id``, ``edits``, ``end_byte``.

    Null and empty texts contain nothing. Repeated rows give repeated results,
    items with equal texts are all reported, and other columns are not read.
    """
    found = [docs.select(key, F.explode(search(text)).alias("match")).select(key, "match.*")
             for search in passage_columns(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    kept = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    for search in passage_columns(benchmark):
        kept = kept.withColumn("found", F.size(search("text"))).where("found = 0")
    return kept.select("doc.*")
