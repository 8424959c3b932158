"""Quality rules for documents, and verdicts on the hosts they come from.

A host whose documents keep failing the rules is rejected as a whole. Many
symbols or repeated lines count only there: a single such text may be a table
or a program, a host full of them publishes junk. The failure rate of a host with few documents says little, so it is shrunk toward
the rate of all hosts: a beta distribution is fitted to the rates of the hosts
(method of moments) and serves as the prior of each host's own rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.joins import bounded_broadcast
from tidings.llm.storage import stored
from tidings.llm.texts import text_function, words

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
#: Documents that the prior of a host counts as: where all hosts are alike, and at least.
ALIKE = 1e6
LEAST_PRIOR = 2.0

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = (*_FIELDS, "n_lines")


def _repeated_words(tokens: list[bytes]) -> int:
    """Words inside ``WINDOW``-word windows that the text holds more than once."""
    n = len(tokens) - WINDOW + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in tokens], np.uint64)
    key, size = ids[:n], len(numbers)
    for k in range(1, WINDOW):
        if size * len(numbers) >= 2**64:
            _, key = np.unique(key, return_inverse=True)
            key, size = key.astype(np.uint64), n
        key = key * np.uint64(len(numbers)) + ids[k : n + k]
        size *= len(numbers)
    _, where, counts = np.unique(key, return_inverse=True, return_counts=True)
    repeated = counts[where] > 1
    covered = np.zeros(len(tokens), bool)
    for k in range(WINDOW):
        covered[k : n + k] |= repeated
    return int(covered.sum())


def measures(text: str | None) -> dict[str, int]:
    """Counts of one text; a null text counts as an empty one."""
    text = text or ""
    raw = text.encode()
    tokens = words(raw)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(tokens),
        "word_chars": len(b"".join(tokens).decode()),
        "n_symbols": sum(raw.count(symbol) for symbol in SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _repeated_words(tokens),
        "n_lines": len(lines),
    }


def text_measures(text: Column) -> Column:
    """The counts of a text as a struct of longs."""
    return text_function(", ".join(f"{name} long" for name in _MEASURES),
                         pa.struct([(name, pa.int64()) for name in _MEASURES]), lambda: measures)(text)


def base_failed() -> Column:
    """True for texts of under ten words or with a fifth of their words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def host_failed() -> Column:
    """True for texts that count against their host.

    Those are the failed ones, and texts with over one symbol for ten words or
    with over three tenths of their lines repeated.
    """
    return (F.col("base_failed") | (10 * F.col("n_symbols") > F.col("n_words"))
            | (10 * F.col("n_dup_lines") > 3 * F.col("n_lines")))


def host_verdicts(judged: DataFrame, failed: str = "host_failed", host: str = "host",
                  max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    Rates of small hosts differ by chance alone. This part is taken out of
    their spread, so the prior is as strong as the hosts are alike (moments of
    the beta-binomial distribution). Where the spread is no more than chance,
    as with hosts of one document each, every host has the common rate.
    """
    hosts = (judged.where(F.col(host).isNotNull()).groupBy(host)
             .agg(F.count("*").alias("host_docs"),
                  F.sum(F.col(failed).cast("long")).alias("host_failures")))
    n, rate = F.col("host_docs"), F.col("host_failures") / F.col("host_docs")
    count, docs, squares, failures, within, raw = hosts.agg(
        F.count("*"), F.sum(n), F.sum(n * n), F.sum("host_failures"), F.sum(n * rate * (1 - rate)), F.sum(n * rate * rate)).first()
    mean, strength = (failures / docs if docs else 0.0), ALIKE
    if count > 1 and docs > count:
        between, within = (raw - docs * mean**2) / (count - 1), within / (docs - count)
        size = (docs - squares / docs) / (count - 1)
        if between > within:
            strength = min(ALIKE, max(LEAST_PRIOR, (within * size) / (between - within)))
    shrunk = (F.col("host_failures") + mean * strength) / (F.col("host_docs") + strength)
    return hosts.select(host, "host_docs", "host_failures", shrunk.alias("host_rate"),
                        (shrunk > max_rate).alias("host_rejected"))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    host: str = "source", max_rate: float = 0.5) -> DataFrame:
    """The counts of every document, its own verdict and that of its host.

    ``kept`` is false for documents with ``base_failed`` and for all documents
    of a rejected host. Documents without a host are judged on their
    own. Null and empty texts have no words and fail. Other columns of
    ``docs`` are not read; each input row gives one row, repeated rows too. An
    empty table gives an empty result.
    """
    counted = docs.select(F.col(key), F.col(host).alias("host"), text_measures(F.col(text)).alias("m"))
    judged = stored(counted.select(key, "host", "m.*").withColumn("base_failed", base_failed())
                    .withColumn("host_failed", host_failed()), "judged")
    hosts = bounded_broadcast(host_verdicts(judged, max_rate=max_rate))
    return (judged.join(hosts, "host", "left")
            .select(key, *_FIELDS, "base_failed",
                    (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
                    "host", "host_rate"))
