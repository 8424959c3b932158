"""Removing long strings that occur again and again in a corpus.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts
earlier in the corpus: in a document with a smaller key, or further up in the
same document. Matches never cross documents.

Equal strings have to meet, wherever they are. So each string of ``LENGTH``
bytes is represented by an anchor, the 16-gram in it with the smallest hash:
equal strings have equal anchors. Neighbouring strings mostly share theirs, and
together they form a piece of text. Pieces overlap and are several times as long
as the texts, so the anchors are counted first, and only pieces whose anchor occurs
again are cut. These are dealt out to shards by their anchor. A task sorts the
suffixes of its shard, and those that share ``LENGTH`` bytes with a neighbour are
repeats.

Anchors that a sample shows to be frequent are spread over many shards. Each
shard then passes on one string of every kind it has, and these are merged over
the shards: they are dealt out by ranges of the sort order, in which Spark finds
the place of each by binary search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.storage import stored
from tidings.llm.suffixes import common_prefixes, suffix_array
from tidings.llm.texts import text_function

LENGTH = 100
GRAM = 16
#: Bytes of text whose pieces share a shard; the pieces overlap and take about three times as much.
SHARD_BYTES = 2 << 20
#: Shards over which the pieces of a frequent anchor are spread for each one that it would fill.
SPREAD = 64
#: Texts that are searched for frequent anchors, and how many of them have to share one.
SAMPLE, FREQUENT = 2_000, 20
#: Bytes of pieces that a task holds to drop equal ones before it passes them on.
HELD_BYTES = 12 << 20


def pieces(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each piece of a text."""
    windows = len(raw) - LENGTH + 1
    if windows < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    n = len(raw) - GRAM + 1
    head = np.ndarray((n,), "<u8", raw, strides=(1,))
    tail = np.ndarray((n,), "<u8", raw, offset=8, strides=(1,))
    hashed = (head ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0x9E3779B97F4A7C15)
    hashed ^= hashed >> np.uint64(29)
    hashed *= np.uint64(0xBF58476D1CE4E5B9)
    lowest = (hashed & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    span, width = LENGTH - GRAM + 1, 1
    while width < span:
        step = min(width, span - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1])
    ends = np.append(starts[1:], windows) + LENGTH - 1
    return hashed[(lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64), starts, ends


def _packed(text: Column) -> Column:
    """Compressed UTF-8 bytes of texts, for the way through a shuffle."""
    def prepare() -> Callable[[str | None], bytes]:
        pack = zstandard.ZstdCompressor().compress
        return lambda text: pack((text or "").encode())

    return text_function("binary", pa.binary(), prepare)(text)


def _anchors(frequent: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Anchors of each text but the frequent ones; those that a text has more than once come twice."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for place, text in zip(*(column.to_pylist() for column in batch.columns)):
                anchors, counts = np.unique(pieces((text or "").encode())[0], return_counts=True)
                found.append(np.repeat(anchors, np.minimum(counts, 2)))
                places.append(np.full(len(found[-1]), place))
            anchors = np.concatenate(found)
            rare = ~np.isin(anchors, frequent)
            yield pa.record_batch([pa.array(anchors[rare]), pa.array(np.concatenate(places)[rare])],
                                  ["anchor", "place"])

    return find


_PIECE = pa.schema([("doc", pa.int64()), ("same", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                    ("anchor", pa.int64()), ("piece", pa.binary())])


def _cut(frequent: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pieces under frequent anchors and under those that are listed with a text.

    A piece that the task has seen earlier in the corpus is passed on without its bytes.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, bytes], tuple] = {}
        size = 0
        repeats: list[tuple] = []
        everywhere = frozenset(frequent)
        unpack = zstandard.ZstdDecompressor().decompress

        def flush() -> pa.RecordBatch:
            rows = [(*place[1:], anchor, piece) for (anchor, piece), place in held.items()]
            rows += [(*place[1:], 0, None) for place in _merged(repeats)]
            held.clear()
            repeats.clear()
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _PIECE.types)]
                                   if rows else [pa.array([], kind) for kind in _PIECE.types], schema=_PIECE)

        for batch in batches:
            for doc, same, packed, listed in zip(*(column.to_pylist() for column in batch.columns)):
                raw = unpack(packed)
                again = frozenset(listed or ())
                for anchor, start, end in zip(*(column.tolist() for column in pieces(raw))):
                    if anchor not in again and anchor not in everywhere:
                        continue
                    key, place = (anchor, raw[start:end]), (doc is None, doc, same, start, end)
                    first = held.setdefault(key, place)
                    if first is place:
                        size += end - start
                    elif first != place:
                        earlier = min(first, place, key=_order)
                        repeats.append(place if earlier is first else first)
                        held[key] = earlier
                if len(repeats) > 100_000:
                    repeats = _merged(repeats)
                if size > HELD_BYTES or len(repeats) > 50_000:
                    yield flush()
                    size = 0
        yield flush()

    return cut


def _merged(places: list[tuple]) -> list[tuple]:
    """Places of repeated text, with those of a document that touch or overlap made into one."""
    merged: list[tuple] = []
    for place in sorted(places):
        if merged and merged[-1][:3] == place[:3] and place[3] <= merged[-1][4]:
            merged[-1] = (*merged[-1][:4], max(merged[-1][4], place[4]))
        else:
            merged.append(place)
    return merged


def _order(place: tuple) -> tuple:
    return place[0], place[1] or 0, *place[2:]


_SPAN = "doc long, same long, start long, end long, string binary"


def _sharing(rows: pa.Table) -> pa.Table:
    """Without pieces that are alone under their anchor, which share no string with any other.

    Those under an anchor that other shards have too always stay.
    """
    _, where, counts = np.unique(rows["anchor"].to_numpy(), return_inverse=True, return_counts=True)
    return rows.filter(pa.array((counts[where] > 1) | rows["spread"].to_numpy(zero_copy_only=False)))


def _repeats(shard: pa.Table) -> pa.Table:
    """Spans of one shard that are covered by repeated strings, and the strings to compare with other shards."""
    known = shard.filter(pc.is_null(shard["piece"])).select(["doc", "same", "start", "end"])
    known = known.append_column("string", pa.nulls(len(known), pa.binary()))
    fresh = shard.filter(pc.is_valid(shard["piece"]))
    fresh = fresh.append_column("last", pc.is_null(fresh["doc"]).cast(pa.int64())).sort_by(
        [(name, "ascending") for name in ("last", "doc", "same", "start")])
    # Rows equal in key and text give the same places, each of which counts once.
    places = np.stack([fresh[name].fill_null(0).to_numpy() for name in ("last", "doc", "same", "start")])
    fresh = fresh.filter(pa.array(np.append(True, (places[:, 1:] != places[:, :-1]).any(0))[: len(fresh)]))
    fresh = _sharing(fresh)
    # Equal pieces are repeats but for the first.
    seen: set[tuple[int, bytes]] = set()
    first = np.array([len(seen) < (seen.add(piece) or len(seen))
                      for piece in zip(fresh["anchor"].to_pylist(), fresh["piece"].to_pylist())], bool)
    again = fresh.filter(pa.array(~first)).select(["doc", "same", "start", "end"])
    known = pa.concat_tables([known, again.append_column("string", pa.nulls(len(again), pa.binary()))])
    fresh = _sharing(fresh.filter(pa.array(first)))
    if not len(fresh):
        return known
    spread = fresh["spread"].to_numpy(zero_copy_only=False)
    texts = fresh["piece"].to_pylist()
    lengths = np.array([len(text) for text in texts])
    starts = np.cumsum(lengths) - lengths
    text = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(text)
    kind = np.cumsum(common_prefixes(text, order, starts, LENGTH) < LENGTH)
    owner = np.repeat(np.arange(len(texts)), lengths)
    whole = np.flatnonzero(order + LENGTH <= (starts + lengths)[owner[order]])
    at, kind = order[whole], kind[whole]
    # Pieces are in corpus order and overlap only as far as their strings differ: the first position comes first.
    by_kind = np.lexsort((at, kind))
    at, kind = at[by_kind], kind[by_kind]
    new = np.ones(len(at), bool)
    new[1:] = kind[1:] != kind[:-1]
    later = np.sort(at[~new])
    cut = np.ones(len(later), bool)
    cut[1:] = (later[1:] != later[:-1] + 1) | (owner[later[1:]] != owner[later[:-1]])
    begin, end = later[cut], later[np.append(cut[1:], True)[: len(later)]] + LENGTH
    firsts = at[new & spread[owner[at]]]

    def spans(begin: np.ndarray, end: np.ndarray, strings: pa.Array) -> pa.Table:
        piece = owner[begin]
        shift = fresh["start"].to_numpy()[piece] - starts[piece]
        rows = fresh.select(["doc", "same"]).take(pa.array(piece))
        return (rows.append_column("start", pa.array(begin + shift)).append_column("end", pa.array(end + shift))
                .append_column("string", strings))

    strings = pa.array([text[k : k + LENGTH].tobytes() for k in firsts], pa.binary())
    return pa.concat_tables([known, spans(begin, end, pa.nulls(len(begin), pa.binary())),
                             spans(firsts, firsts + LENGTH, strings)])


def _frequent_anchors(texts: DataFrame, total: int) -> list[int]:
    """Anchors that many texts of a sample share. They only decide where pieces go, not what is found."""
    anchors = text_function("array<long>", pa.list_(pa.int64()),
                            lambda: lambda text: np.unique(pieces((text or "").encode())[0]).tolist())
    drawn = texts.where(F.pmod("same", F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(1, total))
    return [row["anchor"] for row in drawn.select(F.explode(anchors("text")).alias("anchor"))
            .groupBy("anchor").count().where(F.col("count") >= FREQUENT).orderBy(F.desc("count")).limit(10_000).collect()]


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc, same, start, end)`` of text that earlier text repeats; spans may touch and overlap.

    ``docs`` has the columns ``doc``, ``same`` (a hash of the text) and ``text``.
    """
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    shards = size // SHARD_BYTES + 1
    anchors = _frequent_anchors(docs, total)
    frequent = docs.sparkSession.createDataFrame([(anchor,) for anchor in anchors], "frequent long")
    # Texts that share a place, which is rare, only have more pieces cut than needed.
    place = F.shiftrightunsigned(F.xxhash64("doc", "same"), 24)
    again = (docs.select(place.alias("place"), "text")
             .mapInArrow(_anchors(anchors), "anchor long, place long")
             .withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
             .groupBy("place").agg(F.collect_set("anchor").alias("anchors")))
    shard = (F.when(F.col("piece").isNull(), F.xxhash64("doc", "same"))
             .when(F.col("spread"), F.xxhash64("anchor", F.pmod(F.xxhash64("doc", "same"), F.lit(SPREAD))))
             .otherwise(F.xxhash64("anchor")))
    found = stored(docs.select("doc", "same", _packed(F.col("text")).alias("packed"), place.alias("place"))
        .join(again, "place", "left").select("doc", "same", "packed", "anchors")
        .mapInArrow(_cut(anchors), "doc long, same long, start long, end long, anchor long, piece binary")
        .join(F.broadcast(frequent), F.col("anchor") == F.col("frequent"), "left")  # at most 10,000 rows
        .withColumn("spread", F.col("frequent").isNotNull()).drop("frequent")
        .groupBy(F.pmod(shard, F.lit(shards)).alias("shard")).applyInArrow(_repeats, _SPAN), "spans")
    # Every shard passed on one string of each kind, so a kind has no more rows than there are shards.
    passed = found.where("string is not null").repartitionByRange("string")
    position = F.struct(F.col("doc").isNull(), "doc", "same", "start")
    later = (passed.withColumn("first", F.min(position).over(Window.partitionBy("string")))
             .where(position != F.col("first")))
    columns = ["doc", "same", "start", "end"]
    return found.where("string is null").select(columns).union(later.select(columns))


_RESULT = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string())])


def _remaining(raw: bytes, spans: list[dict[str, int]] | None) -> tuple[bytes, int, int]:
    """What is left of a text, its size and the number of gaps."""
    left, at, gaps = [], 0, 0
    end = -1
    for start, stop in sorted((span["start"], span["end"]) for span in spans or ()):
        if start > end:
            left.append(raw[at:start])
            gaps += 1
        end = at = max(end, stop)
    return b"".join([*left, raw[at:]]), len(raw), gaps


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every document: key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Null texts count as empty ones. Documents without a key come last in the
    corpus. Rows that are equal in key and text are one document and get equal
    results. Other columns are not read; an empty table gives an empty result.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.xxhash64(F.col(text)).alias("same"),
                        F.col(text).alias("text"))
    spans = repeated_spans(texts).groupBy("doc", "same").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.select("doc", "same", _packed(F.col("text")).alias("packed")).join(
        spans.withColumnsRenamed({"doc": "d", "same": "s"}),
        F.col("doc").eqNullSafe(F.col("d")) & (F.col("same") == F.col("s")), "left")

    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        unpack = zstandard.ZstdDecompressor().decompress
        for packed, cut in zip(texts, spans):
            left, size, gaps = _remaining(unpack(packed.as_py()), cut.as_py())
            rows.append({"n_bytes": size, "n_removed": size - len(left), "n_spans": gaps,
                         "kept_sha256": sha256(left).hexdigest()})
        return pa.array(rows, type=_RESULT)

    result = F.arrow_udf(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return joined.select(F.col("doc").alias(key), result("packed", "spans").alias("r")).select(key, "r.*")
