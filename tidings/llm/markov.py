"""A hidden Markov language model.

Every word is emitted by a latent state, and states follow each other by
learned probabilities. Frequent words have emission probabilities of their own,
the more of them the more distinct words the corpus has. The other words are
grouped by their ending; a state emits the group, and the word's share of its
group comes from its count in the corpus, so every text has a proper
probability. Words seen once are always in the groups: they tell the states
how likely words are that they have never seen.

Training is Baum-Welch: a short start on a bounded sample, then rounds over all
training texts in which every task adds up the expected counts of its texts and
Spark adds up the tasks. The likelihood of a text is exact: a scaled forward
recursion over all of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored
from tidings.llm.texts import lowered, words

#: Ends every text; no word is empty.
END = b""
#: Groups of less frequent words, by their last two bytes.
ENDINGS = 64
#: Sequences are cut to this length for training, which bounds memory. Scoring never cuts.
SEGMENT = 1024
#: Distinct words that a task counts before it passes the counts on.
MAX_COUNTED = 300_000
#: Sequences that take their steps together.
ABREAST = 512
#: Frequent words: at least (if there are as many), one of so many distinct words, and at most. A task
#: needs about 200 bytes for each of them.
FREQUENT = 30_000
DISTINCT_PER_FREQUENT = 20
MOST_FREQUENT = 100_000


def _ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts, one end of text for each included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                    ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                counts.update(words(lowered(text.as_py())))
                counts[END] += 1
                if len(counts) > MAX_COUNTED:
                    yield flush()
        yield flush()

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Numbers for frequent words and for the groups of the others."""

    counts: dict[bytes, int]
    #: For each ending, the training tokens and distinct words of its group.
    ending_sizes: np.ndarray

    def __post_init__(self) -> None:
        self.numbers = {word: k for k, word in enumerate(self.counts)}
        self.size = len(self.counts) + ENDINGS

    def encode(self, tokens: list[bytes]) -> np.ndarray:
        get, first = self.numbers.get, len(self.counts)
        ids = [get(word, -1) for word in tokens]
        return np.array([k if k >= 0 else first + _ending(word) for k, word in zip(ids, tokens)], np.int32)

    def frequencies(self) -> np.ndarray:
        """Smoothed share of each number in the corpus."""
        n = np.concatenate([np.fromiter(self.counts.values(), float, len(self.counts)), self.ending_sizes[:, 0]]) + 1
        return n / n.sum()


@dataclass
class States:
    """Probabilities of the first state, of the next state, and of what a state emits (by number)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def estimate(cls, counts: np.ndarray, base: np.ndarray) -> States:
        """From expected counts: a row for the start, one for each state's moves, one for each number."""
        k = counts.shape[1]
        start, move, emit = counts[0] + 1 / k, counts[1 : k + 1] + 1 / k, counts[k + 1 :] + 50 * base[:, None]
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


def _abreast(sequences: list[np.ndarray], many: int = ABREAST) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length side by side: their positions, a padded table and the lengths."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    for k in range(0, len(order), many):
        chosen = order[k : k + many]
        lengths = np.array([len(sequences[j]) for j in chosen])
        table = np.zeros((lengths[0], len(chosen)), np.int32)
        for column, j in enumerate(chosen):
            table[: lengths[column], column] = sequences[j]
        yield chosen, table, lengths


def likelihoods(states: States, sequences: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each sequence by the scaled forward recursion.

    The sequences are walked through in blocks of ``SEGMENT`` steps that carry
    the state along, so a long one doesn't make the table of all others longer.
    """
    result = np.zeros(len(sequences))
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    for at in range(0, len(order), 4 * ABREAST):
        chosen = order[at : at + 4 * ABREAST]
        lengths = np.array([len(sequences[j]) for j in chosen])
        total = np.zeros(len(chosen))
        forward = np.repeat(states.start[None], len(chosen), 0)
        for start in range(0, lengths[0], SEGMENT):
            parts = [sequences[j][start : start + SEGMENT] for j in chosen[: np.count_nonzero(lengths > start)]]
            table = np.zeros((len(parts[0]), len(parts)), np.int32)
            for column, part in enumerate(parts):
                table[: len(part), column] = part
            alive = np.searchsorted(-lengths, -np.arange(start, start + len(table)), "left")  # longer than t
            for t, n in enumerate(alive):
                forward = forward[:n] * states.emit[table[t, :n]]
                scale = forward.sum(1)
                total[:n] += np.log10(scale)
                forward = (forward / scale[:, None]) @ states.move
        result[chosen] = total
    return result


def expected_counts(states: States, sequences: list[np.ndarray]) -> np.ndarray:
    """Expected counts of starts, moves and emissions, laid out as ``States.estimate`` takes them."""
    k, size = len(states.start), len(states.emit)
    counts = np.zeros((1 + k + size, k))
    # Every step is scaled, so single precision is enough for counts.
    start, move, emit = (part.astype(np.float32) for part in (states.start, states.move, states.emit))
    parts = [s[at : at + SEGMENT] for s in sequences for at in range(0, len(s), SEGMENT)]
    for _, table, lengths in _abreast(parts):
        alive = np.searchsorted(-lengths, -np.arange(len(table)), "left")
        seen, forward, scales = [], [], []
        ahead = np.repeat(start[None], len(lengths), 0)
        for t, n in enumerate(alive):
            emitted = emit[table[t, :n]]
            here = ahead[:n] * emitted
            scale = here.sum(1, keepdims=True)
            here /= scale
            ahead = here @ move
            seen.append(emitted)
            forward.append(here)
            scales.append(scale)
        back = np.ones((0, k), np.float32)
        for t in range(len(table) - 1, -1, -1):
            n = alive[t]
            if t + 1 < len(table):
                later = alive[t + 1]
                step = seen[t + 1] * back / scales[t + 1]
                counts[1 : k + 1] += move * (forward[t][:later].T @ step)
                back = step @ move.T
            back = np.concatenate([back, np.ones((n - len(back), k), np.float32)])
            forward[t] = forward[t] * back
        counts[0] += forward[0].sum(0)
        numbers = np.concatenate([table[t, :n] for t, n in enumerate(alive)])
        shares = np.concatenate(forward)
        for state in range(k):
            counts[k + 1 :, state] += np.bincount(numbers, shares[:, state], size)
    return counts


def first_states(sequences: list[np.ndarray], base: np.ndarray, k: int, rounds: int = 15, seed: int = 0) -> States:
    """States that start as clusters of texts with similar words and mostly stay in place."""
    size = len(base)
    numbers = np.concatenate(sequences)
    ends = np.cumsum([len(s) for s in sequences])
    starts = np.concatenate([[0], ends[:-1]])
    share = np.random.default_rng(seed).dirichlet(np.ones(k), len(sequences))
    for _ in range(rounds):
        per_token = np.repeat(share, ends - starts, 0)
        emit = np.stack([np.bincount(numbers, per_token[:, j], size) for j in range(k)], 1) + 50 * base[:, None]
        emit /= emit.sum(0)
        fit = np.add.reduceat(np.log(emit)[numbers], starts) + np.log(share.mean(0) + 1e-9)
        share = np.exp(fit - fit.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
    return States(np.full(k, 1 / k), np.full((k, k), 0.1 / k) + 0.9 * np.eye(k), emit)


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words that are seen more often than all others, and more than once.

    The count that separates them comes from a histogram of the counts, so no
    task sorts words. Words with equal counts are in or out together.
    """
    taken, least = 0, None
    for n, words_with_n in counts.where("n > 1").groupBy("n").count().orderBy(F.desc("n")).limit(most).collect():
        taken += words_with_n
        if taken > most:
            break
        least = n
    return counts.where(F.col("n") >= least) if least else counts.where("false")


def _segments(texts: DataFrame, vocabulary: Vocabulary, most: int) -> list[np.ndarray]:
    """A sample of encoded pieces of texts, the same in every run."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                ids = vocabulary.encode([*words(lowered(text.as_py())), END])
                parts = [ids[k : k + SEGMENT].tobytes() for k in range(0, len(ids), SEGMENT)]
                yield pa.record_batch([pa.array(parts, pa.binary())], ["ids"])

    pieces = texts.mapInArrow(cut, "ids binary").orderBy(F.xxhash64("ids")).limit(most)
    return [np.frombuffer(row["ids"], np.int32) for row in pieces.collect()]


def _corpus_round(texts: DataFrame, vocabulary: Vocabulary, states: States) -> np.ndarray:
    """Expected counts over all texts: summed in each task, then by Spark."""
    k = len(states.start)
    names = [f"s{j}" for j in range(k)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + k + vocabulary.size, k))
        for batch in batches:
            total += expected_counts(states, [vocabulary.encode([*words(lowered(t.as_py())), END])
                                              for t in batch.column(0)])
        rows = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(rows), *(pa.array(total[rows, j]) for j in range(k))], ["row", *names])

    summed = (texts.mapInArrow(count, "row long, " + ", ".join(f"{n} double" for n in names))
              .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)))
    total = np.zeros((1 + k + vocabulary.size, k))
    for row in summed.collect():  # one row for each number of the bounded vocabulary
        total[row[0]] = row[1:]
    return total


@dataclass
class LanguageModel:
    counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: Vocabulary
    states: States


def train(texts: DataFrame, n_states: int = 8, frequent: int | None = None, rounds: int = 2, sample: int = 2_000,
          text: str = "text") -> LanguageModel:
    """Count the words of all texts and train the states on all of them.

    ``sample`` is about the number of texts that the starting point is fitted
    on, of which at most twice as many pieces of ``SEGMENT`` words are used.
    ``frequent`` bounds the words with probabilities of their own; by default
    their number follows that of the distinct words. Null texts count as empty ones; an empty table gives a model that knows no word.
    """
    texts = texts.select(F.col(text).alias("text"))
    counts = stored(word_counts(texts), "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    most = frequent or min(MOST_FREQUENT, max(FREQUENT, distinct // DISTINCT_PER_FREQUENT))
    top = stored(frequent_words(counts, most), "frequent_words")
    group = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    endings = (counts.join(F.broadcast(top.select("word")), "word", "left_anti")  # ``most`` rows
               .groupBy(group.alias("ending")).agg(F.sum("n"), F.count("*")).collect())
    sizes = np.zeros((ENDINGS, 2))
    for ending, n, different in endings:
        sizes[ending] = n, different
    ordered = sorted(top.collect(), key=lambda row: (-row["n"], row["word"]))
    vocabulary = Vocabulary({bytes(row["word"]): row["n"] for row in ordered}, sizes)
    base = vocabulary.frequencies()
    drawn = texts.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * sample / max(1, counts.where(
        F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])).dropDuplicates()
    start = _segments(drawn, vocabulary, 2 * sample)
    states = first_states(start or [vocabulary.encode([END])], base, n_states)
    for _ in range(rounds):
        states = States.estimate(_corpus_round(texts, vocabulary, states), base)
    return LanguageModel(counts, tokens, distinct, vocabulary, states)


_SCORED = ("n_tokens long, n_known long, log_counts double, score double, "
           "others array<struct<word: binary, n: long>>")
_OTHER = pa.struct([("word", pa.binary()), ("n", pa.int64())])


def _scored(model: LanguageModel) -> Callable[[Column], Column]:
    vocabulary, states = model.vocabulary, model.states
    log_counts = np.log10(np.fromiter(vocabulary.counts.values(), float, len(vocabulary.counts)) + 1)
    log_counts = np.concatenate([log_counts, np.zeros(ENDINGS)])
    # A word's share of its group is (c + 1) / (tokens + distinct words + 1).
    log_groups = np.concatenate([np.zeros(len(vocabulary.counts)), np.log10(vocabulary.ending_sizes.sum(1) + 1)])

    def score(texts: pa.Array) -> pa.Array:
        sequences, words_left, times, offsets, known = [], [], [], [0], []
        for text in texts:
            tokens = [*words(lowered(text.as_py())), END]
            ids = vocabulary.encode(tokens)
            rare = np.flatnonzero(ids >= len(vocabulary.counts)).tolist()
            others = Counter([tokens[k] for k in rare])
            words_left.extend(others.keys())
            times.extend(others.values())
            offsets.append(len(times))
            known.append(len(ids) - len(rare))
            sequences.append(ids)
        values = likelihoods(states, sequences) - [log_groups[ids].sum() for ids in sequences]
        others = pa.StructArray.from_arrays([pa.array(words_left, pa.binary()), pa.array(times, pa.int64())],
                                            fields=list(_OTHER))
        return pa.StructArray.from_arrays(
            [pa.array([len(ids) for ids in sequences], pa.int64()), pa.array(known, pa.int64()),
             pa.array([log_counts[ids].sum() for ids in sequences], pa.float64()), pa.array(values, pa.float64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), others)],
            names=["n_tokens", "n_known", "log_counts", "score", "others"])

    return F.arrow_udf(score, _SCORED)


def score_texts(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Scores of all texts, with the columns ``keep`` of ``docs``.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training,
    ``train_tokens`` the tokens of training. ``base_score`` is the add-one
    unigram log10 probability and ``score`` that of the hidden Markov model.
    Null and empty texts consist of their end only. Repeated rows give repeated
    results.
    """
    scored = stored(docs.select(*keep, F.monotonically_increasing_id().alias("row_no"),
                                _scored(model)(F.col(text)).alias("s"))
                    .select(*keep, "row_no", "s.*"), "scored")
    others = (scored.select("row_no", F.explode("others").alias("other")).select("row_no", "other.*")
              .join(model.counts.withColumnRenamed("n", "count"), "word")
              .groupBy("row_no").agg(F.sum("n").alias("known"),
                                     F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("logs")))
    logs = F.coalesce("logs", F.lit(0.0))
    spread = float(np.log10(model.tokens + model.distinct + 1))
    return (scored.drop("others").join(others, "row_no", "left")
            .select(*keep, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                    F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("log_counts") + logs - F.col("n_tokens") * spread).alias("base_score"),
                    (F.col("score") + logs).alias("score")))
