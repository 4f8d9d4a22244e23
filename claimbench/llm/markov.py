"""A hidden Markov language model over words, trained on a whole corpus, and exact scores of texts.

Every word has a probability of its own in each state. States come to stand for languages and
styles. Training is Baum-Welch: each task computes expected counts over its texts, Spark adds them
up, and the sums are the next model. They form a table with a row for each word, however many
there are: tasks have the most frequent words at hand, and the others are joined to the texts that
need them. Only the model that training starts from groups rare words, by their last bytes. The
likelihood of a text is that of the scaled forward recursion over all its words and its end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.words import in_chunks, word_hashes
from claimbench.session import output_dir

#: Hidden states, words with a symbol of their own and word classes at the start, and words that every task has at hand.
STATES, SYMBOLS, CLASSES, AT_HAND = 6, 30_000, 256, 250_000
#: Longest run of words that training works through in one go, words trained on at once, and words of the texts that share one lookup.
PIECE, BATCH_WORDS, GROUP_WORDS = 512, 250_000, 1_000_000
#: Stands for the end of a text.
END = np.uint64(1)
#: Added to each count, also to that of the one word that stands for all unseen ones.
PRIOR = 0.1
#: Parts of an occurrence to which each task rounds a word's expected counts. They then take much less disk,
#: and a word's sums are off by less than an 8,000th of its occurrences.
COUNT_STEPS = 4096
#: Expected counts by state, and the rows in which tasks return them.
STATE_COLUMNS = [f"s{k}" for k in range(STATES)]
COUNTS = f"kind byte, word long, n long, {', '.join(f'{c} float' for c in STATE_COLUMNS)}"


def tokens_of(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, each text followed by its end: (hashes, classes, where texts begin and the last ends)."""
    words, endings, bounds = word_hashes(texts)
    hashes = np.insert(words, bounds[1:], END)
    return hashes, np.insert(endings, bounds[1:], 0), bounds + np.arange(len(bounds))


def count_words(docs: DataFrame) -> DataFrame:
    """Count of every token of ``docs`` (text): word, ending, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, _ = tokens_of(batch.column("text"))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "ending": endings[first].astype(np.int16), "n": n})

    counts = docs.select("text").mapInArrow(count, "word long, ending short, n long")
    return counts.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, ordered by hash, and totals of all words.

    ``class_mass`` is the sum, over the other words of a class and the unseen word, of count and prior.
    """

    words: np.ndarray
    counts: np.ndarray
    class_mass: np.ndarray
    total: int
    distinct: int

    def symbols(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """A symbol for each token: its word's own, or else that of its class."""
        at, found = positions(self.words, hashes)
        return np.where(found, at + CLASSES, endings)


def positions(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash is in the sorted ``words``, and whether it is there at all."""
    if not len(words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return at, words[at] == hashes


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What the start of training needs to know of the counts; bounded by ``SYMBOLS`` whatever the corpus."""
    top = counts.orderBy(F.desc("n"), "word").limit(SYMBOLS).toArrow()
    totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    mass = np.full(CLASSES, PRIOR)
    for row in totals:
        mass[row["ending"]] += row["n"] + PRIOR * row["words"]
    np.subtract.at(mass, top["ending"].to_numpy(), n + PRIOR)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], np.maximum(mass, PRIOR), sum(r["n"] for r in totals), sum(r["words"] for r in totals))


@dataclass
class MarkovModel:
    """Probabilities of the first state, of the next state and, by symbol, of symbols in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of sequences from long to short, and how many of them still run at each step."""
    order = np.argsort(-lengths, kind="stable")
    running = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    return order, running


def log10_likelihood(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of the probability of each sequence, by the forward recursion scaled at every step."""
    lengths = np.diff(bounds)
    order, running = steps(lengths)
    starts, result, state = bounds[:-1][order], np.zeros(len(lengths)), None
    for t, n in enumerate(running):
        emitted = model.emit[symbols[starts[:n] + t]]
        state = emitted * (model.start if t == 0 else state[:n] @ model.move)
        scale = state.sum(axis=1)
        state /= scale[:, None]
        result[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = result
    return out


def transfers(model: MarkovModel, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each piece of a text, how its last state depends on its first: a matrix, up to a factor, that also weighs the symbols."""
    order, running = steps(lengths)
    first, states = starts[order], len(model.start)
    weights = np.tile(np.eye(states), (len(order), 1, 1))
    for t, n in enumerate(running):
        moved = weights[:n] if t == 0 else (weights[:n].reshape(-1, states) @ model.move).reshape(-1, states, states)
        np.multiply(moved, model.emit[symbols[first[:n] + t]][:, None], out=weights[:n])
        # Often enough to stay far from the smallest number a double can hold.
        if t % 8 == 7:
            weights[:n] /= weights[:n].sum(axis=(1, 2), keepdims=True)
    out = np.empty_like(weights)
    out[order] = weights
    return out


def over_cuts(model: MarkovModel, symbols: np.ndarray, cuts: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the rest of a text says about each piece of it: the state before the piece, by all that comes
    earlier, and weights of its last state, by all that comes later.

    ``opens`` marks pieces that begin a text; nothing comes before these, and their first row is not used.
    """
    before, after = np.ones((2, len(opens), len(model.start)))
    parts = np.flatnonzero(~opens | ~np.append(opens[1:], True))
    weights = transfers(model, symbols, cuts[parts], cuts[parts + 1] - cuts[parts])
    state = later = None
    for i, matrix in zip(parts, weights):
        if not opens[i]:
            before[i] = state
        state = (model.start if opens[i] else state @ model.move) @ matrix
        state /= state.sum()
    for i, matrix in zip(parts[::-1], weights[::-1]):
        if i + 1 < len(opens) and not opens[i + 1]:
            after[i] = later
        later = model.move @ (matrix @ after[i])
        later /= later.sum()
    return before, after


def expected_counts(
    model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray, opens: np.ndarray | None = None, before: np.ndarray | None = None, after: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected first states, moves and (symbol, state) pairs over all sequences, by forward and backward recursion.

    Sequences are whole texts or, with the last three arguments, pieces as ``over_cuts`` describes them.
    """
    order, running = steps(np.diff(bounds))
    if not len(running):
        return np.zeros(len(model.start)), np.zeros_like(model.move), np.zeros_like(model.emit)
    if opens is None:
        opens, before, after = np.ones(len(order), bool), *np.ones((2, len(order), len(model.start)))
    starts, offsets = bounds[:-1][order], np.concatenate([[0], np.cumsum(running)])
    opens, before, after = (x[order][: running[0]] for x in (opens, before, after))
    # Steps one after another, and in each step the sequences that still run.
    packed = np.concatenate([starts[:n] + t for t, n in enumerate(running)])
    emitted = model.emit[symbols[packed]]
    forward, backward = np.empty_like(emitted), np.empty_like(emitted)
    for t, n in enumerate(running):
        now = slice(offsets[t], offsets[t] + n)
        entered = np.where(opens[:, None], model.start, before @ model.move) if t == 0 else forward[offsets[t - 1] : offsets[t - 1] + n] @ model.move
        forward[now] = emitted[now] * entered
        scale = forward[now].sum(axis=1, keepdims=True)
        forward[now] /= scale
        emitted[now] /= scale
    last = offsets[np.diff(bounds)[order][: running[0]] - 1] + np.arange(running[0])
    backward[last] = after / (forward[last] * after).sum(axis=1, keepdims=True)
    for t in range(len(running) - 2, -1, -1):
        n = running[t + 1]
        later = slice(offsets[t + 1], offsets[t + 1] + n)
        backward[offsets[t] : offsets[t] + n] = (emitted[later] * backward[later]) @ model.move.T
    occupied = forward * backward
    reached = emitted * backward
    moves = before[~opens].T @ reached[: running[0]][~opens]
    if len(running) > 1:
        previous = np.concatenate([np.arange(offsets[t], offsets[t] + n) for t, n in enumerate(running[1:])])
        moves = moves + forward[previous].T @ reached[offsets[1] :]
    pairs = np.stack([np.bincount(symbols[packed], occupied[:, k], len(model.emit)) for k in range(len(model.start))], axis=1)
    return occupied[: running[0]][opens].sum(axis=0), model.move * moves, pairs


def estimate(start: np.ndarray, moves: np.ndarray, pairs: np.ndarray, prior: np.ndarray) -> MarkovModel:
    """The model with the highest likelihood for expected counts; ``prior`` (share of each symbol) is
    mixed in with the weight of a thousandth of each state's counts and 100 more."""
    start, moves = start + 1, moves + 1
    weight = pairs.sum(axis=0) * 1e-3 + 100
    emit = pairs + prior[:, None] * weight
    return MarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def pieces(bounds: np.ndarray) -> np.ndarray:
    """Bounds of texts, with those longer than ``PIECE`` cut into such pieces."""
    return np.unique(np.concatenate([np.arange(a, b, PIECE) for a, b in zip(bounds[:-1], bounds[1:])] + [bounds[-1:]]))


def add_up(model: MarkovModel, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``expected_counts`` of whole texts, some ``BATCH_WORDS`` at a time.

    Long texts are worked on in pieces side by side, which changes no count.
    """
    cuts = pieces(bounds)
    opens = np.isin(cuts[:-1], bounds)
    before, after = over_cuts(model, symbols, cuts, opens)
    sums, first = expected_counts(model, symbols, cuts[:1]), 0
    while first < len(cuts) - 1:
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + BATCH_WORDS, side="right")) - 1)
        found = expected_counts(model, symbols, cuts[first : last + 1], opens[first:last], before[first:last], after[first:last])
        sums = tuple(a + b for a, b in zip(sums, found))
        first = last
    return sums


def first_model(docs: DataFrame, words: Vocabulary, prior: np.ndarray, sample: int, rounds: int, seed: int = 0) -> MarkovModel:
    """A model to start from: ``rounds`` of training on about ``sample`` texts from random emissions and states that last."""
    n = docs.count()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.lit(1 << 30)) / (1 << 30)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, bounds = tokens_of(batch.column("text"))
            symbols = words.symbols(hashes, endings).astype("<i4")
            yield pa.RecordBatch.from_pydict({"symbols": pa.array([symbols[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    rows = sorted(r["symbols"] for r in docs.where(draw < sample / max(n, 1)).select("text").mapInArrow(look_up, "symbols binary").collect())
    sequences = [np.frombuffer(r, "<i4") for r in rows]
    rng = np.random.default_rng(seed)
    emit = prior[:, None] * rng.gamma(2.0, size=(len(prior), STATES))
    model = MarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.01) + np.eye(STATES) * (1 - 0.01 * STATES), emit / emit.sum(axis=0))
    if sequences:
        symbols, bounds = np.concatenate(sequences), np.concatenate([[0], np.cumsum([len(x) for x in sequences])])
        for _ in range(rounds):
            model = estimate(*add_up(model, symbols, bounds), prior)
    return model


def start_model(docs: DataFrame, words: Vocabulary, sample: int, rounds: int) -> MarkovModel:
    """``first_model``, with each symbol's share of all words as prior."""
    prior = np.full(CLASSES + SYMBOLS, PRIOR)
    prior[:CLASSES] += words.class_mass
    prior[CLASSES : CLASSES + len(words.counts)] += words.counts
    return first_model(docs, words, prior / prior.sum(), sample, rounds)


@dataclass
class TrainedModel:
    """Probabilities of the first and the next state, and expected state counts of every word.

    ``table`` has them for all words (word, n and a column for each state); ``words``, ``counts``
    and ``states`` repeat the most frequent ones, ordered by hash. ``occupied`` is the sum over all words.
    """

    start: np.ndarray
    move: np.ndarray
    occupied: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    states: np.ndarray
    total: int
    distinct: int
    table: DataFrame | None

    def emissions(self, hashes: np.ndarray, others: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Count of each word and its probability in each state; ``others`` has the rows of ``table`` for words not at hand."""
        n, states = np.zeros(len(hashes), np.int64), np.zeros((len(hashes), STATES))
        more = others["word"].to_numpy().view(np.uint64)
        order = np.argsort(more)
        more_states = np.stack([others[c].to_numpy() for c in STATE_COLUMNS], axis=1)[order]
        for words, counts, known in ((self.words, self.counts, self.states), (more[order], others["n"].to_numpy()[order], more_states)):
            at, found = positions(words, hashes)
            n[found], states[found] = counts[at[found]], known[at[found]]
        # As in ``estimate``, with a word's share of all words as prior.
        weight = self.occupied * 1e-3 + 100
        share = (n + PRIOR) / (self.total + PRIOR * (self.distinct + 1))
        return n, (states + share[:, None] * weight) / (self.occupied + weight)


def state_counts(bounds: np.ndarray, model: MarkovModel, words: np.ndarray, symbols: np.ndarray) -> pa.RecordBatch:
    """Expected counts over texts as rows of ``COUNTS``; ``symbols`` has the place in ``words`` of each token.

    Words have kind 0; first states have kind 1, and moves from each state kind 2.
    """
    start, moves, pairs = add_up(model, symbols, bounds)
    table = np.concatenate([np.round(pairs * COUNT_STEPS) / COUNT_STEPS, start[None], moves]).astype(np.float32)
    kind = np.repeat([0, 1, 2], [len(words), 1, STATES]).astype(np.int8)
    keys = np.concatenate([words.view(np.int64), np.arange(1 + STATES) - 1])
    n = np.concatenate([np.bincount(symbols, minlength=len(words)), np.zeros(1 + STATES, np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(kind), pa.array(keys), pa.array(n), *(pa.array(table[:, k]) for k in range(STATES))], ["kind", "word", "n", *STATE_COLUMNS])


def next_model(counts: DataFrame, path: str) -> TrainedModel:
    """The model with the highest likelihood for the expected ``counts``, whose sums are written to ``path``."""
    spark = counts.sparkSession
    counts.groupBy("kind", "word").agg(F.sum("n").alias("n"), *(F.sum(c).cast("float").alias(c) for c in STATE_COLUMNS)).write.parquet(path)
    summed = spark.read.parquet(path)
    table = summed.where("kind = 0").drop("kind")
    rest = summed.where("kind > 0").orderBy("kind", "word").toArrow()
    rest = np.stack([rest[c].to_numpy() for c in STATE_COLUMNS], axis=1).astype(np.float64) if rest.num_rows else np.zeros((1 + STATES, STATES))
    totals = table.agg(F.sum("n").alias("total"), F.count("*").alias("distinct"), *(F.sum(c).alias(c) for c in STATE_COLUMNS)).first()
    top = table.orderBy(F.desc("n"), "word").limit(AT_HAND).toArrow()
    words = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    start, moves = rest[0] + 1, rest[1:] + 1
    return TrainedModel(
        start / start.sum(), moves / moves.sum(axis=1, keepdims=True), np.array([totals[c] or 0.0 for c in STATE_COLUMNS]),
        words[order], top["n"].to_numpy()[order], np.stack([top[c].to_numpy() for c in STATE_COLUMNS], axis=1)[order],
        totals["total"] or 0, totals["distinct"], table,
    )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text, group) compressed, those of one group and batch together, as texts take most of a shuffle's disk."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        batch = batch.sort_by("group")
        groups, first = np.unique(batch.column("group").to_numpy(), return_index=True)
        packed = []
        for a, b in zip(first, [*first[1:], batch.num_rows]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                stream.write_batch(batch[a:b])
            packed.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(packed, pa.binary())], ["group", "packed"])


def unpack(packed: pa.Table) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(x.as_buffer()).read_all() for x in packed["packed"])


def with_model(docs: DataFrame, model: TrainedModel, use: Callable[[TrainedModel, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """What ``use`` makes of the model, groups of ``docs`` (doc_id, text) and the rows of the model's table that these need beyond those at hand."""
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, table=None))
    groups = -(-max(model.total, 1) // GROUP_WORDS)
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_chunks(batch.column("text")):
                hashes, _, bounds = tokens_of(texts)
                rare = ~positions(shared.value.words, hashes)[1]
                group = np.repeat(batch.column("group")[first : first + len(texts)].to_numpy(), np.diff(bounds))
                group, hashes = group[rare], hashes[rare]
                order = np.lexsort((hashes, group))
                group, hashes = group[order], hashes[order]
                new = np.ones(len(group), bool)
                new[1:] = (group[1:] != group[:-1]) | (hashes[1:] != hashes[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(group[new]), pa.array(hashes[new].view(np.int64))], ["needed_by", "word"])

    needed = docs.select("text", "group").mapInArrow(others, "needed_by long, word long").join(model.table, "word")
    packed = docs.mapInArrow(pack, "group long, packed binary")
    return packed.groupBy("group").cogroup(needed.groupBy("needed_by")).applyInArrow(lambda texts, rows: use(shared.value, unpack(texts), rows), schema)


def train(docs: DataFrame, words: Vocabulary, folder: str, sample: int = 1000, rounds: int = 20, passes: int = 2) -> TrainedModel:
    """Baum-Welch: ``rounds`` on a sample to start from, then ``passes`` (at least one) over all of ``docs`` (doc_id, text).

    The expected counts of each pass are written below ``folder``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, start_model(docs, words, sample, rounds)))

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        for batch in batches:
            for _, texts in in_chunks(batch.column("text"), 16 << 20):
                hashes, endings, bounds = tokens_of(texts)
                found, first, symbols = np.unique(hashes, return_index=True, return_inverse=True)
                # Shares within a class are the same in all states and so don't change expected counts.
                emit = model.emit[vocabulary.symbols(found, endings[first])]
                yield state_counts(bounds, MarkovModel(model.start, model.move, emit), found, symbols)

    def later_pass(model: TrainedModel, texts: pa.Table, others: pa.Table) -> pa.Table:
        hashes, _, bounds = tokens_of(texts["text"].combine_chunks())
        found, symbols = np.unique(hashes, return_inverse=True)
        emit = model.emissions(found, others)[1]
        return pa.Table.from_batches([state_counts(bounds, MarkovModel(model.start, model.move, emit), found, symbols)])

    model = next_model(docs.select("text").mapInArrow(first_pass, COUNTS), f"{folder}/states-0")
    for n in range(1, passes):
        model = next_model(with_model(docs, model, later_pass, COUNTS), f"{folder}/states-{n}")
    return model


def score_texts(docs: DataFrame, model: TrainedModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known, train_tokens, base_score, score.

    ``score`` is the model's log10 probability of the text and its end, ``base_score`` that of
    its words by their counts alone. Every row is scored, repeated ones too; a null text is
    empty and has only its end.
    """

    def score(model: TrainedModel, texts: pa.Table, others: pa.Table) -> pa.Table:
        hashes, _, bounds = tokens_of(texts["text"].combine_chunks())
        found, symbols = np.unique(hashes, return_inverse=True)
        n, emit = model.emissions(found, others)
        weight = np.log10((n + PRIOR) / (model.total + PRIOR * (model.distinct + 1)))
        # Every text has its end, so no slice is empty.
        known, base = (np.add.reduceat(x[symbols], bounds[:-1]) for x in ((n > 0).astype(np.int64), weight))
        scores = log10_likelihood(MarkovModel(model.start, model.move, emit), symbols, bounds)
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": np.diff(bounds), "n_known": known,
            "train_tokens": np.full(len(known), model.total), "base_score": base, "score": scores,
        })

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return with_model(docs, model, score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(doc_id.cast("string")) % 10 == 0


def scored_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document by a model trained on nine tenths of them."""
    folder = output_dir(spark, "markov")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    seen = docs.where(~held_out(F.col("doc_id")))
    count_words(seen).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = vocabulary(counts)
    scores = score_texts(docs, train(seen, words, folder))
    return scores.withColumn("held_out", held_out(F.col("doc_id"))).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
