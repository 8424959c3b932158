"""Landed feed files: ZIP archives of headerless, tab-separated lines.

A feed file holds one member named by its 15-minute slot and kind
(``.export.CSV`` events, ``.mentions.CSV`` mentions, ``.gkg.csv``
knowledge-graph lines). The only Python step is opening the archives
(``mapInArrow`` with ``zipfile``); splitting, validation and typing of the
lines are built-in Spark expressions.

A ZIP cannot be split, so parallelism comes from the number of files: the
files are spread over tasks by path before expansion. Each task holds one
archive's members in memory at a time and yields their lines in bounded
chunks; the archives reach Python in Arrow batches bounded by bytes
(``spark.sql.execution.arrow.maxBytesPerBatch`` in the session settings).
"""

from __future__ import annotations

import io
import lzma
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.functions.columns import feed_kind, file_name, typed_record, with_column_once
from tidings.schemas import EVENT_LAYOUT, MENTION_LAYOUT

#: Rows of the expansion: one per line, or one per unreadable file with
#: ``error`` set and no member or line.
EXPANDED_SCHEMA = ("path string, member string, line_no int, line binary, error string")

#: File-name endings of the three feeds.
EVENT_FILES = ".export.CSV.zip"
MENTION_FILES = ".mentions.CSV.zip"
GKG_FILES = ".gkg.csv.zip"

#: Lines per output batch of the expansion.
CHUNK_LINES = 8192


def read_landed_files(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """Landed files of a folder (recursively) as ``(path, modification_time,
    length, content)``, one row per file."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(folder)
            .withColumnRenamed("modificationTime", "modification_time"))


def split_lines(data: bytes) -> list[bytes]:
    """Split on LF, drop one trailing CR per line and the empty piece after a
    final LF; other empty lines are kept."""
    pieces = data.split(b"\n")
    if pieces and pieces[-1] == b"":
        pieces.pop()
    return [p[:-1] if p.endswith(b"\r") else p for p in pieces]


def _read_members(content: bytes) -> list[tuple[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return [(m.filename, archive.read(m)) for m in archive.infolist() if not m.is_dir()]


_EXPANDED_ARROW = pa.schema([("path", pa.string()), ("member", pa.string()),
                             ("line_no", pa.int32()), ("line", pa.binary()),
                             ("error", pa.string())])


def _lines_batch(path: str, member: str, lines: list[bytes], first: int) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_arrays([
        pa.array([path] * n, pa.string()), pa.array([member] * n, pa.string()),
        pa.array(range(first, first + n), pa.int32()), pa.array(lines, pa.binary()),
        pa.nulls(n, pa.string())], schema=_EXPANDED_ARROW)


def _expand(batches):
    """mapInArrow body: archives in, lines out (or one error row per
    unreadable archive), in Arrow batches of at most ``CHUNK_LINES`` lines.
    A file yields lines only if every member reads."""
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            try:
                members = _read_members(contents[i].as_py())
            except (zipfile.BadZipFile, zlib.error, EOFError, ValueError, OSError,
                    NotImplementedError, RuntimeError, lzma.LZMAError) as exc:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.nulls(1, pa.string()), pa.nulls(1, pa.int32()),
                     pa.nulls(1, pa.binary()), pa.array([f"unreadable: {exc}"])],
                    schema=_EXPANDED_ARROW)
                continue
            for member, data in members:
                lines = split_lines(data)
                for start in range(0, len(lines), CHUNK_LINES):
                    yield _lines_batch(path, member, lines[start:start + CHUNK_LINES], start + 1)


def spread_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread files over at least ``partitions`` tasks by path.

    A source that already yields a partition per file is left alone; a
    stored table of files (a few row groups) is repartitioned so that
    archives expand in parallel.
    """
    spark = files.sparkSession
    partitions = partitions or spark.sparkContext.defaultParallelism
    if files.isStreaming or files.rdd.getNumPartitions() >= partitions:
        return files
    return files.repartition(partitions, "path")


def expand_archives(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every line of every member of every archive, plus one error row per
    unreadable archive (``EXPANDED_SCHEMA``)."""
    src = files.select("path", "content")
    if not files.isStreaming:
        src = spread_files(src, partitions)
    return src.mapInArrow(_expand, EXPANDED_SCHEMA)


def zip_lines(files: DataFrame) -> DataFrame:
    """``(path, member, line_no, line)`` for every line of every readable
    archive; lines are raw bytes, not decoded."""
    return expand_archives(files).filter(F.col("error").isNull()).drop("error")


def unreadable_files(expanded: DataFrame) -> DataFrame:
    """``(path, error)`` of archives that could not be read."""
    return expanded.filter(F.col("error").isNotNull()).select("path", "error")


def files_of_kind(files: DataFrame, ending: str) -> DataFrame:
    """Files whose name ends in ``ending`` (case counts)."""
    return files.filter(file_name("path").endswith(ending))


def _fields(line: F.Column) -> F.Column:
    return F.split(line.cast("string"), "\t", -1)


def classify_lines(lines: DataFrame, n_fields: int) -> DataFrame:
    """Add ``fields`` (the split line) and ``reason`` (NULL when the line is
    accepted): not valid UTF-8, or not exactly ``n_fields`` fields."""
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    split = with_column_once(lines, "fields", F.when(valid, _fields(F.col("line"))))
    reason = (F.when(F.col("fields").isNull(), F.lit("invalid utf-8"))
              .when(F.size("fields") != n_fields,
                    F.format_string(f"expected {n_fields} fields, found %d", F.size("fields"))))
    return split.withColumn("reason", reason)


def ingested_schema(layout) -> StructType:
    """Schema of the typed records of a feed."""
    return StructType.fromDDL(", ".join(["path string", "line_no int", *(f"{name} {kind}" for _, name, kind in layout)]))


def parse_records(classified: DataFrame, layout) -> DataFrame:
    """Typed records of the accepted lines: ``path``, ``line_no`` and the
    typed columns of ``layout``."""
    accepted = classified.filter(F.col("reason").isNull())
    cols = typed_record(lambda i, _: F.get(F.col("fields"), i), layout)
    return accepted.select("path", "line_no", *cols)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """``(path, line_no, reason, line)`` of the rejected lines."""
    return classified.filter(F.col("reason").isNotNull()) \
        .select("path", "line_no", "reason", "line")


def ingest_lines(expanded: DataFrame, layout) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected lines of expanded feed lines."""
    classified = classify_lines(expanded.filter(F.col("error").isNull()), len(layout))
    return parse_records(classified, layout), rejected_lines(classified)


def ingest_event_files(files: DataFrame) -> DataFrame:
    """Typed event rows (61 fields) of every accepted line of the readable
    event archives, with ``path`` and 1-based ``line_no``."""
    return ingest_lines(expand_archives(files_of_kind(files, EVENT_FILES)), EVENT_LAYOUT)[0]


def ingest_mention_files(files: DataFrame) -> DataFrame:
    """Typed mention rows (16 fields) of every accepted line of the readable
    mention archives, with ``path`` and 1-based ``line_no``."""
    return ingest_lines(expand_archives(files_of_kind(files, MENTION_FILES)), MENTION_LAYOUT)[0]


def ingest_raw_lines(files: DataFrame) -> DataFrame:
    """``(path, line_no, value)`` for every line of the readable
    knowledge-graph archives; bytes unchanged (invalid UTF-8 and empty lines
    kept)."""
    return zip_lines(files_of_kind(files, GKG_FILES)).select(
        "path", "line_no", F.col("line").alias("value"))


def raw_line_counts(raw: DataFrame) -> DataFrame:
    """Lines per file of forwarded raw lines."""
    return raw.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))


def feed_file_line_counts(files: DataFrame) -> DataFrame:
    """Per landed file: kind, whether it reads, and its lines read, accepted
    and rejected. Event and mention lines are accepted when they are valid
    UTF-8 with 61 or 16 fields; knowledge-graph lines always are."""
    expanded = expand_archives(files)
    kind = feed_kind("path")
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    n = F.size(_fields(F.col("line")))
    accepted = (F.when(kind == "export", valid & (n == len(EVENT_LAYOUT)))
                .when(kind == "mentions", valid & (n == len(MENTION_LAYOUT)))
                .otherwise(F.lit(True)))
    per_file = expanded.groupBy("path").agg(
        F.max(F.col("error").isNotNull()).alias("_bad"),
        F.count("line").alias("n_lines"),
        F.count(F.when(F.col("line").isNotNull() & accepted, 1)).alias("n_accepted"))
    listed = files.select("path")
    bad = F.coalesce(F.col("_bad"), F.lit(False))
    return (listed.join(per_file, "path", "left")
            .select("path", feed_kind("path").alias("kind"), (~bad).alias("readable"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_accepted", F.lit(0)).cast("bigint").alias("n_accepted"),
                    (F.coalesce("n_lines", F.lit(0))
                     - F.coalesce("n_accepted", F.lit(0))).cast("bigint").alias("n_rejected")))


def wire_message(fields: F.Column, wire_names) -> F.Column:
    """A JSON object mapping each wire name to its field text, empty text
    kept as an empty string."""
    return F.to_json(F.struct(*[F.get(fields, i).alias(w) for i, w in enumerate(wire_names)]))

