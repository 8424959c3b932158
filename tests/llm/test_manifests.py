"""Web archives, Merkle proofs and whitening against direct versions, on small rows with odd cases."""

import base64
import gzip
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm import merkle, warc, whitening


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_leaf(row, text):
    values = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][k : k + 8])) for k in range(0, len(levels[-1]), 8)])
    return levels


def slow_proofs(rows, found):
    """Build every tree in memory and walk up from each leaf."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, slow_leaf(r, r["text"]))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [slow_levels([slow_leaf(row, row["text"]) for row in groups[name]]) for name in names]
    top = slow_levels([tree[-1][0] for tree in trees])
    for k, name in enumerate(names):
        for place, row in enumerate(groups[name]):
            beside, folded = "", slow_leaf(row, found(row["text"]))
            for levels, pos in ((trees[k], place), (top, k)):
                for level in levels[:-1]:
                    start = pos - pos % 8
                    before, after = "".join(level[start:pos]), "".join(level[pos + 1 : start + 8])
                    beside, folded, pos = beside + before + after, sha(before + folded + after), pos // 8
            yield (row["doc_id"], trees[k][0][place], trees[k][-1][0], top[-1][0], sha(beside), folded,
                   folded == top[-1][0])


DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, root string"


@pytest.mark.parametrize("langs", [["en"], [None, "", "de", "en", "fr", "é"], [f"l{k}" for k in range(70)]])
def test_proofs_equal_trees_in_memory(spark, langs):
    rng = random.Random(len(langs))
    rows = [(k, rng.choice(["Some Text", "none changed", "É", "", None]), rng.choice(langs), "s", k, "x", None)
            for k in range(150)]
    rows += [(None, None, None, None, None, None, None), rows[7], rows[7], (900, "Only ONE of its kind " * 9000, "zz", None, 1, "", "")]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    limit = spark.conf.get(merkle.ROW_LIMIT)
    result = merkle.proofs(docs, {"text": F.lower("text")})
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    wanted = slow_proofs([r.asDict() for r in docs.collect()], lambda text: text and text.lower())
    assert Counter(map(tuple, result.collect())) == Counter(wanted)
    assert spark.conf.get(merkle.ROW_LIMIT) == limit


def test_proofs_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, "", "")], DOCS)
    assert merkle.proofs(docs.limit(0)).count() == 0
    row = merkle.proofs(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == sha("")


PAGES = "page_id long, url string, html string, digest string, key string"


def test_pages_come_back_from_archives(spark, tmp_path):
    # Made-up pages; one holds what separates records, and one what looks like another record.
    texts = ["<p>é</p>", "a\r\n\r\n\r\n\r\nb", "x\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\ny", "", None,
             "long " * 200_000, "\n", " \x00\x85 "]
    rows = [(k, f"http://h{k}.example/a b?c={k}", text, "", "") for k, text in enumerate(texts * 3)]
    rows += [(None, None, "no key", None, None), (None, None, "no key", None, None), (70, "::\r\nX-Bad: 1", "é" * 99, "", ""), rows[-1]]
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{tmp_path}/out")
    found = warc.captures(warc.read_archives(spark, f"{tmp_path}/out"))
    answers = found.where("response.kind = 'response'").select(F.col("response.payload")).collect()
    assert {bytes(row[0]).decode() for row in answers} == {text or "" for _, _, text, *_ in rows}
    assert found.where("request is null or metadata is null or response is null").count() == 0
    latest = {}
    for key, _, text, *_ in rows:
        latest[text or ""] = max(latest.get(text or "", -1), -1 if key is None else key)
    wanted = Counter()
    for key, _, text, *_ in rows:
        data, best = (text or "").encode(), latest[text or ""]
        again = key is not None and key != best
        wanted[key, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               "revisit" if again else "response", best if again else None] += 1
    assert Counter(map(tuple, warc.captured_pages(found).collect())) == wanted


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/out")
    assert warc.captured_pages(warc.captures(warc.read_archives(spark, f"{tmp_path}/out"))).count() == 0


def test_archives_of_other_writers():
    # Made-up records: each compressed by itself, the request names the response, and the last one is cut short.
    def record(kind, name, more, block):
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http;msgtype=response\r\n"
    data = record("warcinfo", "i", "", b"software: x") + record("response", "a", http, b"HTTP/1.0 200 OK\r\nA: b:c\r\n\r\nbody\r\n\r\n")
    data += record("request", "b", "WARC-Concurrent-To: <a>\r\n", b"GET /")
    rows = list(warc.parse_archive(data + record("metadata", "c", "", b"x" * 5000)[:-30]))
    assert [row[0] for row in rows] == ["warcinfo", "response", "request", "damaged"]
    assert rows[1][5:8] == ([("a", "b:c")], b"body\r\n\r\n", 8) and rows[2][2] == "<a>"


VECTORS = "vec_id long, embedding array<float>, n string, x int"


def test_whitening_equals_eigenvectors(spark):
    rng = np.random.default_rng(3)
    plain = rng.normal(0, 0.2, (300, 20)) * np.linspace(1, 4, 20)
    rows = [(k, v.tolist(), "a", 1) for k, v in enumerate(plain)] + [(k, plain[5].tolist(), "", 2) for k in range(400, 700)]
    odd = [None, [], [0.1] * 19, [None] + [0.1] * 19, [float("nan")] * 20, [float("inf")] * 20, [1e30] * 20]
    rows += [(k, v, None, None) for k, v in enumerate(odd, 900)] + [(None, plain[6].tolist(), None, None)]
    found = whitening.whitened(spark.createDataFrame(rows, VECTORS).repartition(6), most=16).toPandas()
    x = np.floor(64 * plain.astype(np.float32).astype(float)).astype(int) + 1_000_000
    assert len(np.unique(x, axis=0)) == 300 and len(found) == 16 * 601
    off = 300 * x - x.sum(axis=0)
    variance, vectors = np.linalg.eigh(off.T @ off / 300**3)
    wanted = off / 300 @ vectors[:, :-17:-1] / np.sqrt(variance[:-17:-1])
    first = found[found.vec_id < 300].sort_values(["vec_id", "component"])
    got = first.whitened.to_numpy().reshape(300, 16)
    assert np.abs(np.abs(got) - np.abs(wanted)).max() < 1e-9
    assert np.abs(got.T @ got / 300 - np.eye(16)).max() < 1e-9 and found.identity_error.max() < 1e-9
    assert (first.deviation.to_numpy()[::16] == (off**2).sum(axis=1)).all() and (found.n == 300).all()
    assert np.allclose(first.explained[:16], variance[:-17:-1] / variance.sum())


def test_whitening_without_full_rank(spark):
    rng = np.random.default_rng(4)
    plain = rng.integers(-60, 60, (50, 3)) / 64
    rows = [(k, [*v.tolist(), 0.5, float(v[0] + v[1]), float(v[0])], "", 0) for k, v in enumerate(plain)]
    found = whitening.whitened(spark.createDataFrame(rows, VECTORS)).toPandas()
    assert set(found.component) == {1, 2, 3} and found.identity_error.max() < 1e-9
    assert abs(found.groupby("component").explained.first().sum() - 1) < 1e-9
    same = spark.createDataFrame(rows[:1] * 3, VECTORS)
    assert whitening.whitened(same).count() == whitening.whitened(same.limit(0)).count() == 0
