"""Document log-probabilities from a log-bilinear language model.

The model predicts a token from the two tokens before it. The vocabulary of
words with vectors of their own grows with the square root of the training
text; the rarer words share 64 forms by their last two bytes, and within a form
a word has its smoothed share of the corpus counts. It is trained by
noise-contrastive estimation on every training token: each task runs over its
own documents from a common start, and the vectors are averaged, each by how
often a task saw its word. Words lie in classes of like endings and frequency,
about the root of the vocabulary in number; a word's context vectors are
its own plus those of its class. The model first predicts the class and then the
word within it, so both sums are short enough to be taken exactly, and scores
are true log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtable.llm.staging import Staging
from logtable.llm.words import split_words, text_chunks, tidy

FORMS = 64
DIMENSIONS = 24
#: Words with vectors of their own, for each root of the number of training tokens.
WORDS_PER_ROOT = 4
#: Tokens that a task learns from, for each vector that it hands on.
TOKENS_PER_VECTOR = 128
LEAST_TASKS = 8
BLOCK = 1024
KNOWN_WORDS = 200_000
NOISE = 48
BATCH = 2048
START_ROWS = 400
START_BYTES = 20_000
CHUNK_BYTES = 1 << 19
END_TOKEN = np.uint64(1)


class Tokens(NamedTuple):
    """Tokens of several texts, each text closed by an end token."""

    hashes: np.ndarray
    forms: np.ndarray
    sizes: np.ndarray


def read_tokens(texts: pa.Array) -> Tokens:
    """Lower-cased words and ends; null is an empty text."""
    words = split_words(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.int64) if len(words.ends) else np.zeros(0, np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)] if len(last) else 0, 0)
    forms = (last * 31 + before.astype(np.int64) * 17) % FORMS
    at = words.first[1:]
    return Tokens(
        np.insert(words.hashes(), at, END_TOKEN), np.insert(forms, at, 0).astype(np.int64), np.diff(words.first) + 1
    )


class Vocabulary(NamedTuple):
    """Counts of the most frequent words, sorted by hash, with the number of each that has vectors, or -1.

    The forms of all other words are numbered from ``own``.
    """

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    own: int

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Number of every token, and its count; 0 for words that are not among the frequent ones."""
        if not len(self.hashes):
            return self.own + tokens.forms, np.zeros(len(tokens.hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, tokens.hashes), len(self.hashes) - 1)
        known = self.hashes[at] == tokens.hashes
        numbers = np.where(known & (self.numbers[at] >= 0), self.numbers[at], self.own + tokens.forms)
        return numbers, np.where(known, self.counts[at], 0)


def contexts(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words one and two places before each token; before a text stands an end (number 0)."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    one, two = np.zeros_like(words), np.zeros_like(words)
    one[1:], two[2:] = words[:-1], words[:-2]
    return np.where(place > 0, one, 0), np.where(place > 1, two, 0)


NEAR, FAR, OUT = (slice(k * DIMENSIONS, (k + 1) * DIMENSIONS) for k in range(3))
BIAS = 3 * DIMENSIONS


class LogBilinear:
    """Scores of word or class w after (one, two): (near[one] + far[two]) . out[w] + bias[w].

    Here near and far are sums over a word and its class.

    ``table`` has a row of near, far, out and bias for every word, and after them one for every class.
    Class c holds the words from edges[c] to edges[c + 1].
    """

    def __init__(self, table: np.ndarray, noise: np.ndarray) -> None:
        self.table, self.noise = table, noise
        self.class_of, self.edges = word_classes(noise)

    @classmethod
    def start(cls, noise: np.ndarray) -> LogBilinear:
        """Small random vectors, and the log frequency of each word and class as its bias."""
        _, edges = word_classes(noise)
        both = np.concatenate([noise, np.add.reduceat(noise, edges[:-1])])
        table = np.random.default_rng(11).normal(0, 0.1, (len(both), BIAS + 1)).astype(np.float32)
        table[:, BIAS] = np.log(both)
        return cls(table, noise)

    def hidden(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The vector that a context is scored by."""
        words, shared = self.table[: len(self.noise)], self.table[len(self.noise) :]
        near = words[one, NEAR] + shared[self.class_of[one], NEAR]
        return near + words[two, FAR] + shared[self.class_of[two], FAR]

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """One pass of noise-contrastive estimation over (word, one, two) arrays; returns how often each row was seen."""
        rng, words = np.random.default_rng(5), len(self.noise)
        seen = np.zeros(len(self.table), np.int64)
        # Each kind of vector has a table of its own while it is learned, with the squared slopes so far.
        tables = [np.ascontiguousarray(self.table[:, columns]) for columns in (NEAR, FAR, slice(OUT.start, None))]
        near, far, out = ((x, np.full_like(x, 3e-5)) for x in tables)
        shares = self.noise, np.add.reduceat(self.noise, self.edges[:-1])
        levels = [(first, np.cumsum(x), np.log(NOISE * x).astype(np.float32)) for first, x in zip((0, words), shares, strict=True)]

        small = np.min_scalar_type(len(self.table))

        def added_up(rows: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(rows.astype(small), kind="stable")
            rows = rows[order]
            cuts = np.flatnonzero(np.diff(rows, prepend=-1))
            return rows[cuts], np.add.reduceat(slope[order], cuts, axis=0)

        def step(kind: tuple[np.ndarray, np.ndarray], rows: np.ndarray, slope: np.ndarray) -> None:
            table, sums = kind
            total = sums.take(rows, axis=0)
            total += slope * slope
            sums[rows] = total
            np.divide(slope, np.sqrt(total, out=total), out=total)
            total *= np.float32(0.15)
            total += table.take(rows, axis=0)
            table[rows] = total

        for word, one, two in batches:
            group = self.class_of[word]
            seen += np.bincount(word, minlength=len(seen)) + np.bincount(words + group, minlength=len(seen))
            for at in range(0, len(word), BATCH):
                a, b = one[at : at + BATCH], two[at : at + BATCH]
                hidden = near[0].take(a, axis=0)
                for vectors, rows in ((near, words + self.class_of[a]), (far, b), (far, words + self.class_of[b])):
                    hidden += vectors[0].take(rows, axis=0)
                back = np.zeros_like(hidden)
                for (first, steps, log_noise), target in zip(levels, (word, group), strict=True):
                    w = target[at : at + BATCH]
                    drawn = np.minimum(np.searchsorted(steps, rng.random(NOISE), "right"), len(steps) - 1)
                    true, false = out[0].take(first + w, axis=0), out[0].take(first + drawn, axis=0)
                    real = np.einsum("ij,ij->i", hidden, true[:, :-1]) + true[:, -1] - log_noise[w]
                    fake = hidden @ false[:, :-1].T + false[:, -1] - log_noise[drawn]
                    up = (1 / (1 + np.exp(np.clip(real, -30, 30))) / len(w)).astype(np.float32)
                    np.clip(fake, -30, 30, out=fake)
                    np.exp(np.negative(fake, out=fake), out=fake)
                    down = np.divide(np.float32(-1 / len(w)), np.add(fake, 1, out=fake), out=fake)
                    back += up[:, None] * true[:, :-1] + down @ false[:, :-1]
                    with_bias = np.concatenate([hidden, np.ones((len(w), 1), np.float32)], axis=1)
                    slope = np.concatenate([up[:, None] * with_bias, down.T @ with_bias])
                    rows, slope = added_up(first + np.concatenate([w, drawn]), slope)
                    step(out, rows, slope)
                for context, kind in ((a, near), (b, far)):
                    rows, slope = added_up(context, back)
                    step(kind, rows, slope)
                    # Words of a class stand together, so the classes' slopes are sums of neighbouring rows.
                    classes = self.class_of[rows]
                    cuts = np.flatnonzero(np.diff(classes, prepend=-1))
                    step(kind, words + classes[cuts], np.add.reduceat(slope, cuts, axis=0))
        self.table[:] = np.concatenate(tables, axis=1)
        return seen

    def log_probabilities(self, word: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word after (one, two): that of its class, and its own within the class."""
        hidden = self.hidden(one, two)
        group, words = self.class_of[word], len(self.noise)
        logs = _log_share(hidden, self.table[words:], group)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(self.edges)))
        for c in np.flatnonzero(np.diff(cuts)):
            low, high = self.edges[c : c + 2]
            if high - low > 1:
                rows = order[cuts[c] : cuts[c + 1]]
                logs[rows] += _log_share(hidden[rows], self.table[low:high], word[rows] - low)
        return logs


def word_classes(noise: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every word, and where classes begin and end; each has a like sum of roots of frequencies."""
    mass = np.cumsum(np.sqrt(noise))
    parts = np.floor(mass / mass[-1] * np.sqrt(len(noise)) * (1 - 1e-9))
    begins = np.diff(parts, prepend=-1) > 0
    return np.cumsum(begins) - 1, np.append(np.flatnonzero(begins), len(noise))


def _log_share(hidden: np.ndarray, table: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the softmax over the rows of ``table``, at the chosen row of each hidden vector."""
    out = np.empty(len(hidden))
    hidden = np.concatenate([hidden, np.ones((len(hidden), 1), hidden.dtype)], axis=1)
    weights = np.ascontiguousarray(table[:, OUT.start :].T)
    for at in range(0, len(hidden), 2048):
        scores = hidden[at : at + 2048] @ weights
        top = scores.max(1)
        if np.abs(top).max() > 40:
            scores -= top[:, None]
        own = scores[np.arange(len(scores)), chosen[at : at + 2048]]
        out[at : at + 2048] = own - np.log(np.exp(scores, out=scores).sum(1))
    return out


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, n, form) over all texts, added up within each task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, numbers, forms = map(np.concatenate, zip(*held, strict=True))
            words, first, where = np.unique(words, return_index=True, return_inverse=True)
            numbers = np.bincount(where, numbers, len(words)).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(numbers), pa.array(forms[first])], ["word", "n", "form"]
            )

        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            tokens = read_tokens(chunk.column("text"))
            words, first, numbers = np.unique(tokens.hashes, return_index=True, return_counts=True)
            held.append((words, numbers, tokens.forms[first]))
            if sum(len(x) for x, _, _ in held) > 4_000_000:
                yield merged()
                held.clear()
        if held:
            yield merged()

    rows = texts.select("text").mapInArrow(tidy(count), "word long, n long, form long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.min("form").alias("form"))


def _windows(texts: Iterable[pa.Array], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    for column in texts:
        tokens = read_tokens(column)
        words, _ = vocabulary.look_up(tokens)
        yield (words, *contexts(words, tokens.sizes))


def _add_up(table: pa.Table) -> pa.Table:
    """Sum the weighted vectors that tasks learned for one block of rows."""
    seen, total = np.zeros(BLOCK, np.int64), np.zeros((BLOCK, BIAS + 1))
    for rows, times, values in zip(*(table[x].to_pylist() for x in ("rows", "seen", "vectors")), strict=True):
        at, n = np.frombuffer(rows, np.int64), np.frombuffer(times, np.int64)
        seen[at] += n
        total[at] += n[:, None] * np.frombuffer(values, np.float32).reshape(len(at), -1)
    at = np.flatnonzero(seen)
    mean = (total[at] / seen[at, None]).astype(np.float32)
    return pa.table({"block": table["block"][:1], "rows": [at.tobytes()], "vectors": [mean.tobytes()]})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probabilities (base 10) of every document under a model learned from the others.

    ``docs`` has doc_id and text; rows where ``held_out`` (a condition on doc_id) is
    true or null are scored but not learned from. Returns doc_id, n_tokens (words
    and one end), n_known (tokens seen in training), train_tokens, base_score (a
    unigram model with add-one smoothing and one unseen word) and score (the
    log-bilinear model). Null texts are empty, which leaves the end token;
    repeated rows are scored each; an empty training set gives uniform scores. Texts of
    up to 20,000 bytes give the tasks a common start; all training text is learned from.
    Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    stage = Staging(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    training = rows.where(~held_out)
    counts = stage.write(_count_words(training), "counts")

    totals = np.zeros((2, FORMS), np.int64)
    for x in counts.groupBy("form").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        totals[:, x.form] = x.n, x.words
    train_tokens, distinct = (int(x) for x in totals.sum(1))

    # Executors get the most frequent words and the totals of each form; rarer words are joined below.
    own = 1 + int(WORDS_PER_ROOT * np.sqrt(train_tokens))
    top = counts.orderBy(F.desc("n"), "word").limit(max(KNOWN_WORDS, own)).toArrow()
    hashes, numbers = np.asarray(top["word"]).view(np.uint64), np.asarray(top["n"])
    rank = np.cumsum(hashes != END_TOKEN)
    own = min(own, 1 + int(rank[-1]) if len(rank) else 1)
    endings = np.asarray(top["form"])
    chosen = np.flatnonzero((hashes != END_TOKEN) & (rank < own))
    places = np.where(hashes == END_TOKEN, 0, -1)
    places[chosen[np.argsort(endings[chosen], kind="stable")]] = 1 + np.arange(len(chosen))
    order = np.argsort(hashes)
    vocabulary = Vocabulary(hashes[order], numbers[order], places[order], own)
    has_own = places >= 0
    frequencies = np.bincount(places[has_own], numbers[has_own], own)
    np.subtract.at(totals[0], endings[has_own], numbers[has_own])
    np.subtract.at(totals[1], endings[has_own], 1)
    noise = np.concatenate([frequencies, totals[0]]) + 1.0
    noise /= noise.sum()

    # A common start from some hundred shorter documents keeps the tasks' models alike enough to be averaged.
    short = training.where(F.octet_length("text") <= START_BYTES)
    first = short.orderBy(F.xxhash64("doc_id")).limit(START_ROWS).select("text")
    model = LogBilinear.start(noise)
    for _ in range(3):
        model.train(_windows([first.toArrow()["text"].combine_chunks()], vocabulary))
    begin = spark.sparkContext.broadcast((model.table, noise, vocabulary))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shares, words = begin.value
        own_model = LogBilinear(table.copy(), shares)
        seen = own_model.train(_windows((x.column("text") for x in text_chunks(batches, limit=CHUNK_BYTES)), words))
        for block in range(0, len(seen), BLOCK):
            rows = np.flatnonzero(seen[block : block + BLOCK])
            if len(rows):
                parts = rows, seen[block + rows], own_model.table[block + rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), *(pa.array([x.tobytes()], pa.binary()) for x in parts)],
                    ["block", "rows", "seen", "vectors"],
                )

    # A task hands on as many vectors as it has words, so it reads more text the larger the vocabulary is.
    tasks = max(LEAST_TASKS, train_tokens // (TOKENS_PER_VECTOR * len(noise)))
    learned = training.select("text").coalesce(tasks).mapInArrow(tidy(learn), "block long, rows binary, seen binary, vectors binary")
    mean = learned.groupBy("block").applyInArrow(_add_up, "block long, rows binary, vectors binary").toArrow()
    for x in mean.to_pylist():
        learned_rows = x["block"] + np.frombuffer(x["rows"], np.int64)
        model.table[learned_rows] = np.frombuffer(x["vectors"], np.float32).reshape(len(learned_rows), -1)
    shares = np.log10(totals[0] + totals[1] + 1.0)
    scorer = spark.sparkContext.broadcast((model, vocabulary, shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, words, form_totals = scorer.value
        number = TaskContext.get().partitionId() << 40
        for chunk in text_chunks(batches, limit=CHUNK_BYTES):
            tokens = read_tokens(chunk.column("text"))
            kinds, seen = words.look_up(tokens)
            one, two = contexts(kinds, tokens.sizes)
            logs = np.empty(len(kinds))
            for at in range(0, len(kinds), 1 << 16):
                part = slice(at, at + (1 << 16))
                logs[part] = trained.log_probabilities(kinds[part], one[part], two[part]) / np.log(10)
            spread = kinds >= words.own
            logs[spread] -= form_totals[kinds[spread] - words.own]
            frequent = np.log10(seen + 1.0)
            logs[spread] += frequent[spread]
            begins = np.cumsum(tokens.sizes) - tokens.sizes
            rare = seen == 0
            offsets = np.concatenate([[0], np.cumsum(np.add.reduceat(rare, begins, dtype=np.int64))])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(number + np.arange(chunk.num_rows)),
                    chunk.column("doc_id"),
                    pa.array(tokens.sizes.astype(np.int64)),
                    pa.array(np.add.reduceat(~rare, begins, dtype=np.int64)),
                    pa.array(np.add.reduceat(frequent, begins)),
                    pa.array(np.add.reduceat(logs, begins)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.hashes[rare].view(np.int64))),
                ],
                ["row", "doc_id", "n_tokens", "n_known", "seen", "score", "rare"],
            )
            number += chunk.num_rows

    schema = "row long, doc_id long, n_tokens long, n_known long, seen double, score double, rare array<long>"
    scored = stage.write(rows.mapInArrow(tidy(score), schema), "scored")
    # Words beyond the frequent ones get their counts by a join.
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1)).alias("rest"), F.count(F.lit(1)).alias("found"))
    )
    more = F.coalesce("rest", F.lit(0.0))
    floor = float(np.log10(train_tokens + distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("seen") + more - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
