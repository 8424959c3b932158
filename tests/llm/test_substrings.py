"""Repeated strings against a direct search for every string of 100 bytes."""

import random
from hashlib import sha256

import numpy as np

from tidings.llm import substrings
from tidings.llm.suffixes import common_prefixes, suffix_array


def brute_force(docs):
    """Removed bytes of each document by looking up every string."""
    seen, result = set(), {}
    for doc, text in sorted(docs):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        left = bytes(np.frombuffer(raw, np.uint8)[~gone])
        result[doc] = (len(raw), int(gone.sum()), runs, sha256(left).hexdigest())
    return result


def corpus(seed=1, n=60):
    rng = random.Random(seed)
    letters = "abcdefgh éß\n"
    passage = "".join(rng.choices(letters, k=400))
    docs = []
    for doc in range(n):
        text = "".join(rng.choices(letters, k=rng.randrange(0, 900)))
        if doc % 2:
            start = rng.randrange(0, 250)
            text += passage[start : start + rng.randrange(80, 400)] + text[:150]
        docs.append((doc, text))
    docs += [(n, None), (n + 1, ""), (n + 2, "a" * 700), (n + 3, docs[3][1]), (n + 4, "ab" * 300),
             (n + 5, docs[5][1][:200] + "é" + docs[5][1][200:])]
    return docs


def check(spark, docs):
    table = spark.createDataFrame([(d, t, "extra") for d, t in docs], "doc_id long, text string, same string")
    got = {row[0]: tuple(row[1:]) for row in substrings.without_repeats(table.repartition(5)).collect()}
    assert got == brute_force(docs)


def test_matches_direct_search(spark):
    check(spark, corpus())


def test_frequent_anchors_are_merged_over_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "FREQUENT", 2)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 2_000)
    check(spark, corpus(seed=2))


def test_rows_without_key_and_repeated_rows(spark):
    text = "".join(random.Random(4).choices("abcdef", k=300))
    rows = [(1, text), (1, text), (None, text), (None, "short")]
    got = substrings.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row["doc_id"] or 0, row["n_removed"]) for row in got) == [(0, 0), (0, 300), (1, 0), (1, 0)]


def test_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_array_and_common_prefixes():
    for text in (b"", b"a", b"banana", b"aaaaaaaaaaaaaaaaaaaa", b"abracadabra" * 9, b"\0\0\0\0\0\0\0\0\0\0a\0\0\0"):
        raw = np.frombuffer(text, np.uint8)
        order = suffix_array(raw)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        shared = common_prefixes(raw, order, np.arange(0, max(1, len(text)), 7), 20)
        for k in range(1, len(text)):
            a, b = text[order[k - 1] :], text[order[k] :]
            want = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
            assert shared[k] == min(20, want)
