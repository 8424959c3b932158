"""Operators against brute-force versions, on small rows with odd cases."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from tidings.llm import decontamination, language, licences, markov, mixing, quality, queries, sharding, simhash, toxicity
from tidings.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, slot string"


def texts(seed, n, words=("the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "as", "his", "on")):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randrange(1, 60))) + rng.choice(["", "\n", ".\n"]) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, blank and long texts, repeated rows, and columns named like results."""
    plain = texts(1, 60)
    long = " ".join(texts(2, 3000))
    rows = [(k, t, "en", f"s{k % 3}", None, "x", "y", "z") for k, t in enumerate(plain)]
    rows += [(60, None, None, None, None, None, None, None), (61, "", "en", "s0", 0, "", "", ""),
             (62, " \n\t ", "en", None, 4, "", "", ""), (63, long, "en", "s1", 1, "", "", ""),
             (None, "no key here", "en", "s2", 1, "", "", ""), rows[3], rows[3], (64, "é 1 ; ö", "de", "s1", 2, "", "", "")]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def slow_measures(text):
    import re

    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = Counter(tuple(tokens[k : k + 5]) for k in range(len(tokens) - 4))
    hit = {j for k in range(len(tokens) - 4) if grams[tuple(tokens[k : k + 5])] > 1 for j in range(k, k + 5)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return (len(tokens), sum(map(len, tokens)), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(hit))


def test_quality_counts_and_hosts(spark, odd_docs):
    rows = quality.judge_documents(odd_docs).collect()
    wanted = Counter((row["doc_id"], *slow_measures(row["text"])) for row in odd_docs.collect())
    assert Counter(tuple(row[:6]) for row in rows) == wanted
    for row in rows:
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["kept"] and row["base_failed"])
    assert quality.judge_documents(odd_docs.limit(0)).count() == 0


def test_bad_host_is_rejected_as_a_whole(spark):
    good = "one two three four five six seven eight nine ten eleven"
    rows = [(k, "short", "bad") for k in range(30)] + [(30, good, "bad"), (31, good, "fine"), (32, "x", "fine")]
    rows += [(k, good, "fine") for k in range(40, 60)] + [(70, good, None)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {row["doc_id"] for row in found.collect() if row["kept"]}
    assert kept == {31, 70, *range(40, 60)}


def test_text_of_a_small_host_is_judged_on_its_own(spark):
    good = "one two three four five six seven eight nine ten eleven"
    # Made-up hosts of one text each, a tenth of them full of symbols.
    rows = [(k, good + " ### $$$ |||" * (k % 10 == 0), f"host {k}") for k in range(100)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(row["kept"] for row in found) and {round(row["host_rate"], 3) for row in found} == {0.1}
    rows += [(k, "short", "bad") for k in range(200, 240)] + [(k, good, "fine") for k in range(300, 400)]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {row["host"] for row in found if row["host_rate"] > 0.5} >= {"bad"}


def test_hosts_of_symbols_or_repeated_lines_are_rejected(spark):
    good = "one two three four five six seven eight nine ten eleven"
    # Made-up junk: many symbols, and short lines that come again too far apart for repeated windows.
    symbols = good + " ### $$$ |||"
    lines = "\n".join(f"{a}\nsame line" for a in ("a b c d", "e f g h", "i j k l", "m n o p"))
    rows = [(k, text, host) for host, text, start in (("fine", good, 0), ("symbols", symbols, 100), ("lines", lines, 200))
            for k in range(start, start + 30)]
    rows += [(300, symbols, "fine"), (301, good, "symbols"), (302, good, "lines")]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert not any(row["base_failed"] for row in found)
    assert {row["doc_id"] for row in found if row["kept"]} == {300, *range(30)}


def test_shards_take_turns(spark, odd_docs):
    names = [f"n{k}" for k in range(7)]
    owners = Counter(sharding.fill_table(names, 1009))
    assert max(owners.values()) - min(owners.values()) <= 1
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(before, after) if a != 6) < 1009 / 4
    placed = sharding.place(odd_docs, names, size=1009)
    assert placed.count() == odd_docs.count() and placed.columns == [*odd_docs.drop("slot").columns, "slot", "shard"]
    assert all(names[before[row["slot"]]] == row["shard"] for row in placed.collect())
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def slow_targets(sizes, weights, share, most):
    """Divide the words by weight again and again until no source is above its limit."""
    left, open_, target = share * sum(sizes.values()), set(sizes), {}
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weights[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_mix_reaches_targets(spark, odd_docs):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randrange(0, 40), rng.choice(["a", "a", "a", "a", "é", "b", "c", None])) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, [5.0, 2.0, 1.0]).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for row, (_, text, source) in zip(sorted(found), rows):
        assert row["size"] == len(text.split()) and row["taken"] <= 2 * row["size"]
        sizes[source] += row["size"]
        taken[source] += row["taken"]
        target[source] = row["target"]
    order = ["a", "b", "c", "é", None]
    wanted = slow_targets(sizes, dict(zip(order, [5, 2, 1, 5, 2])), 1.5, 2)
    for source in order:
        assert target[source] == pytest.approx(wanted[source])
        assert abs(taken[source] - target[source]) <= 40
    assert sorted(found) == sorted(mixing.mix(docs.repartition(9), [5.0, 2.0, 1.0]).collect())
    copies = sum(row["copies"] for row in mixing.mix(odd_docs, [1.0]).collect())
    taken = mixing.take(odd_docs, [1.0])
    assert taken.count() == copies and taken.columns == odd_docs.columns
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0


def slow_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    grams = [b" ".join(tokens[k : k + 4]) for k in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxh64_intdigest(gram, 42) for gram in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, odd_docs, monkeypatch):
    rows = odd_docs.select("doc_id", "text").collect()
    found = {row["doc_id"]: row["fingerprint"] for row in simhash.near_duplicates(odd_docs).collect()}
    assert found == {row["doc_id"]: f"{slow_fingerprint(row['text']):016x}" for row in rows}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
    assert simhash.first_of_each(odd_docs).columns == odd_docs.columns
    # All links between random fingerprints and chains of close ones, also if a group is compared in parts.
    monkeypatch.setattr(simhash, "PART", 20)
    rng = random.Random(3)
    prints = {0, 1, 2**64 - 1}
    for _ in range(40):
        start = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            prints.add(start)
            for _ in range(rng.randrange(1, 6)):
                start ^= 1 << rng.randrange(64)
    base = rng.getrandbits(64)
    prints |= {base ^ 1 << a ^ 1 << b for a, b in combinations(range(12), 2)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 4)
    found = {row["node"]: row["component"] for row in components(links).collect()}
    label = {p: p for p in signed}
    close = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    changed = True
    while changed:
        changed = False
        for a, b in close:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    assert {p: found.get(p, p) for p in signed} == label


@pytest.mark.parametrize("distinct", [10**3, 10**6, 10**8])
def test_all_close_fingerprints_meet(spark, monkeypatch, distinct):
    masks = simhash._masks(distinct, 4)
    # A fingerprint is sent once for each choice of leading blocks, not for all choices of equal blocks.
    assert len(masks) == {10**3: 5, 10**6: 5, 10**8: 15}[distinct]
    assert sum(map(len, masks.values())) == {10**3: 5, 10**6: 15, 10**8: 35}[distinct]
    monkeypatch.setattr(simhash, "_masks", lambda n, max_bits: masks)
    monkeypatch.setattr(simhash, "PART", 5)
    rng = random.Random(distinct)
    pairs = []
    for _ in range(200):
        start = rng.getrandbits(64)
        pairs.append((start, start ^ sum(1 << bit for bit in rng.sample(range(64), 4))))
    hub = rng.getrandbits(64)
    pairs += [(hub, hub ^ 1 << bit) for bit in range(64)]
    signed = [tuple(p - (1 << 64) if p >> 63 else p for p in pair) for pair in pairs]
    found = simhash.close_links(spark.createDataFrame([(p,) for p in {*sum(signed, ())}], "fingerprint long"))
    lowest = {row["node"]: row["component"] for row in components(found).collect()}
    assert all(lowest.get(a, a) == lowest.get(b, b) for a, b in signed)
    assert len({lowest.get(a, a) for a, _ in signed}) == 201


def test_small_groups_are_compared_together(monkeypatch):
    rng = random.Random(5)
    lists = []
    for size in [2] * 5000 + [3] * 500 + [40, 41]:
        start = rng.getrandbits(62)
        lists.append([start ^ (rng.randrange(2) * 2 ** rng.randrange(62) if k % 2 else rng.getrandbits(62)) for k in range(size)])
    groups = list(simhash.equal_sizes(pa.array([[], *lists], pa.list_(pa.int64()))[1:]))
    assert [g.shape for g in groups] == [(5000, 2), (500, 3), (1, 40), (1, 41)]
    assert [row.tolist() for g in groups for row in g] == lists
    for g in groups:
        a, b = simhash.close_pairs(g.view(np.uint64), 4)
        flat = g.ravel().tolist()
        assert {*zip(a.tolist(), b.tolist())} == {(i, j) for k in range(0, g.size, g.shape[1])
                for i, j in combinations(range(k, k + g.shape[1]), 2) if (flat[i] ^ flat[j]).bit_count() <= 4}
    monkeypatch.setattr(simhash, "PART", 20)  # the matrices of a run of groups stay as small as that of one large group
    assert max(g.size * g.shape[1] for g in simhash.equal_sizes(pa.array(lists))) <= 41**2


def edited(text, edits, rng):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = rng.choice([text[:k] + text[k + 1 :], text[:k] + "x" + text[k:], text[:k] + "y" + text[k + 1 :]])
    return text


def test_benchmark_passages(spark, odd_docs):
    rng = random.Random(7)
    letters = "abcdefghij klmno"
    items = [(k, "".join(rng.choices(letters, k=rng.randrange(60, 300)))) for k in range(12)]
    docs, wanted = [], set()
    for doc in range(60):
        text = "".join(rng.choices(letters, k=500))
        if doc % 3 == 0:
            item, passage = items[doc % 12]
            text = text[:200] + edited(passage, rng.randrange(0, len(passage) // 20 + 1), rng).upper() + text[200:]
            wanted.add((doc, item))
        docs.append((doc, text))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (98, None), (99, "the"), (None, "")], "item_id long, text string")
    assert {(row[0], row[1]) for row in decontamination.contaminated(docs, benchmark).collect()} == wanted
    assert decontamination.without_passages(docs, benchmark).count() == 40
    assert decontamination.contaminated(odd_docs, benchmark).count() == 0
    assert decontamination.without_passages(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_short_items_are_found_as_whole_words(spark):
    question = "What is the boiling point of water?"
    docs = spark.createDataFrame([(1, f"Quiz. {question} 100 degrees"), (2, question.replace("boiling", "melting")),
                                  (3, "what is the boiling point of waters?"), (4, "so the capital city is larger"),
                                  (5, "the capital city is large."), (6, "the capital city is larger, the capital city is large")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, question), (2, "the capital city is large"), (3, "Paris")], "item_id long, text string")
    found = decontamination.contaminated(docs, items)
    assert {(row[0], row[1], row[2]) for row in found.collect()} == {(1, 1, 0), (5, 2, 0), (6, 2, 0)}


def edit_distance_within(passage, text):
    """Edits of the best alignment of the whole passage with any part of the text."""
    row = np.zeros(len(text) + 1, int)
    letters = np.frombuffer(text, np.uint8)
    steps = np.arange(len(text) + 1)
    for k, byte in enumerate(passage, 1):
        new = np.concatenate([[k], np.minimum(row[:-1] + (letters != byte), row[1:] + 1)])
        row = np.minimum.accumulate(new - steps) + steps
    return row.min()


def test_passages_equal_plain_edit_distance(monkeypatch):
    monkeypatch.setattr(decontamination, "COMMON", 30)
    rng = random.Random(8)
    plain = [" ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), k=14)) for _ in range(30)]
    plain += ["ha " * 40, "ha ho " * 20, "ha " * 20 + "an end that is not repeated at all"]
    index = decontamination.PassageIndex(list(enumerate(plain)))
    assert index.repetitive and len(index.hashes)
    for _ in range(80):
        passage = list(rng.choice(plain))
        for _ in range(rng.randrange(0, 8)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "x", "yz"])
        text = rng.choice(plain)[:30] + " " + "".join(passage) + rng.choice([" tail", " ha" * 30])
        found = {match["item_id"] for match in index.search(text)}
        assert found == {k for k, (_, raw) in enumerate(index.items)
                         if edit_distance_within(raw, text.encode()) <= index.budgets[k]}


def test_repetitive_text_stays_small(monkeypatch):
    items = [(k, f"{'word ' * 60}{k} ends {'otherwise ' * 5}") for k in range(10)]
    monkeypatch.setattr(decontamination, "COMMON", 50)
    index = decontamination.PassageIndex(items)
    tracemalloc.start()
    assert not index.search("word " * 5000)
    found = index.search("word " * 5000 + items[7][1])
    assert {"item_id": 7, "edits": 0} in [{"item_id": match["item_id"], "edits": match["edits"]} for match in found]
    assert tracemalloc.get_traced_memory()[1] < 500e6
    tracemalloc.stop()


def test_language_on_held_out_texts(spark, sf001, odd_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null and lang is not null")
    model = language.fit(docs.where("doc_id % 4 > 0"), per_language=100)
    found = docs.where("doc_id % 4 = 0").select("lang", language.predicted(model)("text").alias("p")).collect()
    assert np.mean([row["lang"] == row["p"]["lang"] for row in found]) > 0.97
    odd = {row["doc_id"]: row["p"] for row in odd_docs.select("doc_id", language.predicted(model)("text").alias("p")).collect()}
    assert {k for k, p in odd.items() if p["lang"] == "und"} == {60, 61, 62}
    assert all(0 <= p["score"] <= 1 for p in odd.values())
    assert model.predict("½ ² ٣ _ 7")["lang"] == "und" and model.predict("½ é")["lang"] != "und"
    assert language.fit(docs.limit(0)) is None


def test_likelihood_is_exact(spark, odd_docs):
    rng = np.random.default_rng(2)
    states = markov.States(*(x / x.sum(axis, keepdims=True) for x, axis in
                             ((rng.random(3), 0), (rng.random((3, 3)), 1), (rng.random((5, 3)), 0))))
    for sequence in (np.array([0]), np.array([1, 4, 2, 2, 0, 3])):
        forward = states.start * states.emit[sequence[0]]
        for number in sequence[1:]:
            forward = forward @ states.move * states.emit[number]
        assert markov.likelihoods(states, [sequence])[0] == pytest.approx(np.log10(forward.sum()))
        assert markov.expected_counts(states, [sequence])[4:].sum() == pytest.approx(len(sequence), rel=1e-4)
    train = odd_docs.where("doc_id < 50")
    model = markov.train(train, n_states=2, frequent=6)
    counts = Counter(w for row in train.collect() for w in [*(row["text"] or "").encode().lower().split(), b""])
    total, distinct = sum(counts.values()), len(counts)
    docs = {row["doc_id"]: [*(row["text"] or "").encode().lower().split(), b""] for row in odd_docs.collect()}
    scored = markov.score_texts(odd_docs, model, ["doc_id"]).collect()
    assert len(scored) == odd_docs.count()
    for row in scored:
        tokens = docs[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens), total)
        assert row["n_known"] == sum(w in counts for w in tokens)
        assert row["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens))
        assert row["score"] < 0
    wanted = slow_scores(model, counts, docs)
    assert all(row["score"] == pytest.approx(wanted[row["doc_id"]]) for row in scored)


def slow_scores(model, counts, docs):
    """The forward recursion over one text after the other, word by word."""
    grouped = defaultdict(list)
    for word, n in counts.items():
        if word not in model.vocabulary.counts:
            grouped[markov._ending(word)].append(n)
    scores = {}
    for key, tokens in docs.items():
        state, total = model.states.start, 0.0
        for word in tokens:
            number, share = model.vocabulary.encode([word])[0], 1.0
            if word not in model.vocabulary.counts:
                group = grouped[markov._ending(word)]
                share = (counts[word] + 1) / (sum(group) + len(group) + 1)
            state = state * model.states.emit[number]
            total += log10(state.sum() * share)
            state = state / state.sum() @ model.states.move
        scores[key] = total
    return scores


def test_long_text_among_short_ones_takes_little_memory():
    rng = np.random.default_rng(5)
    states = markov.States(*(x / x.sum(axis, keepdims=True) for x, axis in
                             ((rng.random(2), 0), (rng.random((2, 2)), 1), (rng.random((50, 2)), 0))))
    sequences = [rng.integers(0, 50, n).astype(np.int32) for n in [100_000, *rng.integers(1, 60, 2000)]]
    tracemalloc.start()
    found = markov.likelihoods(states, sequences)
    assert tracemalloc.get_traced_memory()[1] < 50e6
    tracemalloc.stop()
    assert found[5] == pytest.approx(markov.likelihoods(states, sequences[5:6])[0])


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_model_beats_word_counts_on_held_out_texts(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    found = markov.score_texts(docs.where("doc_id % 7 = 2"), markov.train(docs.where("doc_id % 7 <> 2")), ["doc_id"])
    score, base = found.agg({"score": "sum", "base_score": "sum"}).select("sum(score)", "sum(base_score)").first()
    assert score > base


def test_toxicity_counts_texts_without_joining_them(spark, data_root, monkeypatch):
    counted, first = [], type(spark.range(1)).first
    monkeypatch.setattr(type(spark.range(1)), "first", lambda df: counted.append(df) or first(df))
    queries.toxicity(spark, f"{data_root}/sf0.001")
    plans = [df._jdf.queryExecution().optimizedPlan() for df in counted]
    joined = []
    while plans:
        plan = plans.pop()
        below = [plan.children().apply(k) for k in range(plan.children().size())]
        joined += [side.output().mkString(" ") for side in below if plan.nodeName() == "Join"]
        plans += below
    assert joined and not any("text#" in columns for columns in joined)


def test_toxicity_on_held_out_labels(spark, data_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    docs = docs.join(labels, "doc_id").withColumnRenamed("toxic", "grade")
    model = toxicity.fit(docs.where("doc_id % 3 > 0"))
    found = docs.where("doc_id % 3 = 0").select("grade", toxicity.graded(model)("text").alias("p")).collect()
    hits = defaultdict(list)
    for row in found:
        hits[row["grade"]].append(row["p"]["grade"] > 0)
    assert np.mean(hits[1]) > 0.8 and np.mean(hits[0]) < 0.01
    none = toxicity.fit(docs.where("grade = 0"))
    assert odd_docs.select(toxicity.graded(none)("text").alias("p")).where("p.severity > 0").count() == 0


def test_scoring_counts_only_features_of_the_model():
    weights = {"word": 1.5, "joine*": -0.7, "joined": 0.2, "é": 0.1, "absent": 9.0}
    model = toxicity.SeverityModel(weights, np.array([0.5, 1.0]))
    for text in ["Word, word (WORD) joined joiner *joined* other é", "other words only", "... * \n", " ", "word\x00 word\u2003word"]:
        every = toxicity.features(text)
        known = toxicity.features(text, weights)
        assert [*known.items()] == [(feature, n) for feature, n in every.items() if feature in weights]
        score = sum(weights[feature] * np.log1p(n) for feature, n in known.items())
        reached = 1 / (1 + np.exp(model.thresholds - score))
        assert model.predict(text) == {"severity": pytest.approx(reached.sum()), "grade": (reached > 0.5).sum()}
    assert toxicity.features("Word, word (WORD) joined joiner") == {"word": 3, "joined": 1, "joine*": 2, "joiner": 1}
    assert model.predict(None) == model.predict("") == {"severity": 0.0, "grade": 0}


def test_grades_share_one_scale():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 1))
    grades = np.searchsorted([-0.5, 0.8], x[:, 0] + 0.1 * rng.normal(size=600))
    w, cuts = toxicity.fit_ordinal(np.arange(600), np.zeros(600, int), x[:, 0], grades, 1)
    assert w[0] > 0 and cuts[0] < cuts[1]
    assert np.mean(np.searchsorted(cuts, w[0] * x[:, 0]) == grades) > 0.9


def test_licences_are_inherited(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("r/LICENSE", mit), ("r/a.txt", "words"), ("r/x/COPYING.md", "text\n" + apache), ("r/x/y/z/b", None),
            ("r/x/own", "a\nThis work is licensed under the GNU General Public License, version 3."),
            ("q/c", "der hund mit"), (None, mit), ("r/LICENSE", mit), ("LICENSEE/x", "")]
    found = licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()
    got = {row["path"]: (row["licence"], row["origin"]) for row in found}
    assert len(found) == len(rows)
    assert got == {"r/LICENSE": ("MIT", "own"), "r/a.txt": ("MIT", "r"), "r/x/COPYING.md": ("Apache-2.0", "own"),
                   "r/x/y/z/b": ("Apache-2.0", "r/x"), "r/x/own": ("GPL-3.0", "own"), "q/c": (None, None),
                   None: ("MIT", "own"), "LICENSEE/x": (None, None)}


def test_usual_notices_and_licence_texts(spark):
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""
    mit = """Copyright (c) the authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    affero = """                    GNU AFFERO GENERAL PUBLIC LICENSE
                       Version 3, 19 November 2007
""" + "words of the text\n" * 50 + """  13. Remote Network Interaction; Use with the GNU General Public License.
You have permission to combine any covered work with a work licensed
under version 3 of the GNU General Public License."""
    bsd = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this
   list of conditions and the following disclaimer in the documentation and/or
   other materials provided with the distribution."""
    names = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    mozilla = """Mozilla Public License Version 2.0
==================================

1. Definitions
--------------

1.1. "Contributor"
    means each individual or legal entity that creates, contributes to
    the creation of, or owns Covered Software."""
    wanted = {mozilla: "MPL-2.0", header.format("", 3): "GPL-3.0", header.format("", 2): "GPL-2.0", header.format("Lesser ", 2.1): "LGPL-2.1",
              header.format("Affero ", 3): "AGPL-3.0", affero: "AGPL-3.0", mit: "MIT", bsd: "BSD-2-Clause",
              bsd + names: "BSD-3-Clause", isc: "ISC", "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
              "Licensed under CC BY 3.0": "CC-BY-3.0", "SPDX-License-Identifier: MIT": "MIT", "Released under the GPL": "GPL-3.0",
              "No permission was given, so the terms of the deal were never released.": None}
    rows = [(f"f{k}/LICENSE", text) for k, text in enumerate(wanted)] + [(f"f{k}/a/b", "") for k in range(len(wanted))]
    # Prose makes the words of notices rare, as they are in a corpus.
    rows += [(f"t/{k}", text) for k, text in enumerate(texts(4, 300))]
    found = licences.licences(spark.createDataFrame(rows, "path string, text string")).collect()
    got = {row["path"]: row["licence"] for row in found}
    for k, licence in enumerate(wanted.values()):
        assert got[f"f{k}/LICENSE"] == got[f"f{k}/a/b"] == licence
    assert not any(licence for path, licence in got.items() if path.startswith("t/"))


def test_pipeline_stages(spark, sf0001, odd_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf0001)
    assert result.columns == [*docs.columns, "slot", "shard"] and result.count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        for rows in (odd_docs, odd_docs.limit(0)):
            kept = stage(spark, rows, sf0001)
            assert kept.columns == odd_docs.columns and kept.count() <= 2 * rows.count()
