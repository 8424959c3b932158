"""Near-duplicate documents by SimHash fingerprints.

Texts that share most of their word shingles have fingerprints that differ in
few bits. To find all pairs within ``max_bits`` bits without comparing all with
all, the 64 bits are cut into blocks: two close fingerprints agree in all but
``max_bits`` of them, so they meet under one of the possible choices of equal
blocks. Those that meet are compared by pivots: the Hamming distances to fixed
reference fingerprints are computed once for each, a pair is discarded if any
of its distances differ by more than ``max_bits`` (triangle inequality), and
only the rest are compared bit by bit.

Only distinct fingerprints are compared, however many documents share one. A
group that grows large is cut into parts that are compared two at a time in
separate tasks, and each comparison returns links that hold its clusters
together rather than all close pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidings.llm.components import components
from tidings.llm.storage import stored
from tidings.llm.texts import lowered, text_function, words

SEED = 42
#: Reference fingerprints, drawn once from a fixed seed.
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of one group that a task compares at a time.
PART = 512
#: Shingles whose bits are counted at a time, which bounds memory for long texts.
BLOCK = 65_536


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A bit is set if it is set in over half of the hashes of the text's word
    shingles, repeats included. Shorter texts are one shingle; a text without
    words has fingerprint zero.
    """
    tokens = words(lowered(text))
    if not tokens:
        return 0
    grams = zip(*(tokens[k:] for k in range(shingle))) if len(tokens) >= shingle else iter([tokens])
    n = max(1, len(tokens) - shingle + 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(gram), SEED) for gram in grams), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, BLOCK):
        part = hashes[k : k + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_of(shingle: int = 4):
    """Column function: the fingerprint of a text as a long."""
    return text_function("long", pa.int64(), lambda: lambda text: fingerprint(text, shingle))


def close_pairs(groups: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs that differ in at most ``max_bits`` bits and share a row of ``groups``.

    Positions count through all rows of the matrix.
    """
    count, size = groups.shape
    near = np.tile(np.triu(np.ones((size, size), bool), 1), (count, 1, 1))
    for pivot in PIVOTS:
        distances = np.bitwise_count(groups ^ pivot).astype(np.int8)
        near &= np.abs(distances[:, :, None] - distances[:, None, :]) <= max_bits
    row, a, b = np.nonzero(near)
    a, b, members = row * size + a, row * size + b, groups.ravel()
    close = np.bitwise_count(members[a] ^ members[b]) <= max_bits
    return a[close], b[close]


def spanning_links(groups: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that connect what chains of close pairs connect: one for each member but the first of its chain."""
    a, b = close_pairs(groups.view(np.uint64), max_bits)
    label = np.arange(groups.size)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
    linked = np.flatnonzero(label != np.arange(groups.size))
    return pa.RecordBatch.from_pydict({"a": groups.ravel()[linked], "b": groups.ravel()[label[linked]]})


def equal_sizes(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists as matrices with a list in each row, none with more pairs than two parts of a group have."""
    members, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
    sizes = np.diff(ends)
    for size in np.unique(sizes).tolist():
        starts = ends[:-1][sizes == size]
        for some in np.array_split(starts, -(-len(starts) * size**2 // (2 * PART) ** 2)):
            yield members[some[:, None] + np.arange(size)]


def _masks(distinct: int, max_bits: int) -> dict[int, list[int]]:
    """Bit masks of the choices of equal blocks, listed by the mask of their leading blocks.

    More blocks make the masks longer and the groups smaller, at the price of
    more masks. The number of blocks follows from the number of fingerprints
    such that groups of chance neighbours stay small; every choice finds all pairs.
    The leading blocks of a choice are all but its last, or its only one.
    """
    shared = next(k for k in range(1, 64 - max_bits + 1)
                  if 64 * k / (max_bits + k) >= log2(max(distinct, 2)) - 3 or comb(max_bits + k + 1, k + 1) > 500)
    edges = [round(64 * k / (max_bits + shared)) for k in range(max_bits + shared + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = defaultdict(list)
    for choice in combinations(blocks, shared):
        lead, mask = (total - (1 << 64) if total >> 63 else total for total in (sum(choice[:-1] or choice), sum(choice)))
        masks[lead].append(mask)
    return dict(masks)


def close_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has the column ``fingerprint``, each value once. Each is
    sent once for every choice of leading blocks; the choices that share these
    are made where it arrives, so most rows never leave that task. Only those
    that meet others are dealt out again, which spreads the parts of a large
    group over all tasks.
    """
    masks = _masks(fingerprints.count(), max_bits)
    choices = F.create_map(*(x for lead, full in masks.items() for x in (F.lit(lead), F.array(*map(F.lit, full)))))
    place, group = ["lead", "lead_bits"], ["bits", "mask", "lead", "lead_bits"]
    keyed = (fingerprints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("lead"))
             .withColumn("lead_bits", F.col("fingerprint").bitwiseAND(F.col("lead"))).repartition(*place)
             .select("fingerprint", *place, F.explode(choices[F.col("lead")]).alias("mask"))
             .withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))))
    parts = F.ceil(F.col("count") / PART)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    met = (keyed.withColumn("count", F.count("*").over(Window.partitionBy(*group))).where("count > 1")
           .withColumn("parts", parts).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .where("parts = 1 or own <> other")
           .groupBy(*group, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
           .agg(F.collect_list("fingerprint").alias("members"))
           .select("members", F.xxhash64(*group, "one", "two").alias("task")).repartition("task"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for groups in equal_sizes(batch["members"]):
                yield spanning_links(groups, max_bits)

    return met.select("members").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Key, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key that the row reaches over links of at
    most ``max_bits`` bits, null if none of the rows it reaches has a key.
    Null, empty and blank texts have fingerprint zero and link like any other.
    Repeated rows give repeated results; other columns are not read; an empty
    table gives an empty result.
    """
    marked = stored(docs.select(F.col(key).alias("key"), fingerprint_of(shingle)(text).alias("fingerprint")), "marked")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints")
    reached = components(close_links(distinct.select("fingerprint"), max_bits))
    named = (distinct.join(reached, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One document of every group of near duplicates, with all its columns.

    The document with the smallest key stays; rows without a key come last,
    and among equals the hash of the text decides. Rows equal in key and text
    are the same document, of which one row stays.
    """
    same = F.xxhash64(F.col(text))
    marked = stored(docs.select(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"),
                                         same.alias("same")).alias("key"),
                                fingerprint_of(shingle)(text).alias("fingerprint")), "marked")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints")
    reached = components(close_links(distinct.select("fingerprint"), max_bits))
    kept = (distinct.join(reached, F.col("fingerprint") == F.col("node"), "left")
            .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
            .select(F.col("first.key").alias("key"), F.col("first.same").alias("same")))
    rows = docs.select(F.struct("*").alias("doc"), F.col(key).alias("key"), same.alias("same"))
    return (rows.join(kept, rows["key"].eqNullSafe(kept["key"]) & (rows["same"] == kept["same"]), "left_semi")
            .dropDuplicates(["key", "same"]).select("doc.*"))
