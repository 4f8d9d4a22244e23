"""Language identification from hashed subwords, with a linear model trained on a sample of labelled texts.

A text is the average of the embeddings of its subwords: groups of three and of four bytes that
don't run across a word boundary, each hashed to one of a fixed number of rows. A softmax over a linear
layer gives the languages' probabilities. Embeddings and layer are trained by stochastic
gradient descent; a temperature and the score below which a prediction is rejected are fitted on
texts that training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimbench.llm.words import column_bytes

UNKNOWN = "und"
#: Rows of the embedding table and bytes of text that are hashed at once.
BUCKETS, WINDOW = 1 << 16, 1 << 20

#: ASCII letters in lower case; other ASCII becomes a space; bytes of other characters stay.
LETTERS = np.array([c if c >= 128 or chr(c).isalpha() and chr(c).islower() else c + 32 if chr(c).isalpha() else 32 for c in range(256)], np.uint8)


def subwords(texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows over the texts: the hashed subwords in each, the texts they are from (ascending, each
    once) and the first subword of each of these texts."""
    data, bounds = column_bytes(texts)
    for begin in range(0, len(data), WINDOW):
        end = min(WINDOW, len(data) - begin)
        part = np.full(end + 3, 32, np.uint32)
        text = LETTERS[data[begin : begin + end + 3]]
        part[: len(text)] = text
        a, b, c, d = (part[i : i + end] for i in range(4))
        three = a | b << 8 | c << 16
        hashed = np.stack([three * np.uint32(0x9E3779B1), (three ^ d << 24) * np.uint32(0x85EBCA77)], axis=1) >> 16
        valid = np.stack([b != 32, (b != 32) & (c != 32)], axis=1)
        # Subwords that begin in one text and end in another.
        near = bounds[np.searchsorted(bounds, begin, side="right") : np.searchsorted(bounds, begin + end + 3)] - begin
        for back in (1, 2, 3):
            at = near - back
            at = at[(at >= 0) & (at < end)]
            valid[at, 1] = False
            if back < 3:
                valid[at, 0] = False
        counts = np.concatenate([[0], np.cumsum(valid.sum(axis=1))])
        first = int(np.searchsorted(bounds, begin, side="right")) - 1
        last = int(np.searchsorted(bounds, begin + end, side="left"))
        starts = counts[np.clip(bounds[first : last + 1] - begin, 0, end)]
        some = np.flatnonzero(np.diff(starts))
        if len(some):
            yield hashed[valid], first + some, starts[some]


@dataclass
class LanguageModel:
    """``table`` holds each subword's contribution to the score of each of ``languages``."""

    languages: list[str]
    table: np.ndarray
    temperature: float
    least_score: float

    def logits(self, texts: pa.StringArray) -> np.ndarray:
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for hashed, ids, starts in subwords(texts):
            total[ids] += np.add.reduceat(self.table[hashed], starts, axis=0, dtype=np.float64)
            n[ids] += np.diff(np.append(starts, len(hashed)))
        return total / np.maximum(n, 1)[:, None]

    def predict(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Position of the likeliest language and its probability, for each text."""
        p = softmax(self.logits(texts) / self.temperature)
        return p.argmax(axis=1), p.max(axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: list[str], dims: int = 16, epochs: int = 6, rate: float = 4.0, lost: float = 0.001, seed: int = 0) -> LanguageModel:
    """Train on texts given as (subwords, their shares of the text) and calibrate on every fifth of them.

    Predictions that score less than all but ``lost`` of the right ones are to be rejected.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    embeddings, layer = rng.uniform(-1, 1, (BUCKETS, dims)) / dims, np.zeros((dims, len(languages)))
    y, n = np.array([languages.index(x) for x in labels]), len(labels)
    held = np.arange(n) % 5 == 4 if n >= 20 else np.zeros(n, bool)
    order = np.flatnonzero(~held)
    for epoch in range(epochs):
        for i in rng.permutation(order):
            ids, share = features[i]
            hidden = share @ embeddings[ids]
            error = softmax(hidden @ layer)
            error[y[i]] -= 1
            step = rate * (1 - epoch / epochs)
            down = layer @ error
            layer -= step * np.outer(hidden, error)
            embeddings[ids] -= step * share[:, None] * down
    table = embeddings @ layer
    check = np.flatnonzero(held) if held.any() else order
    logits = np.array([share @ table[ids] for ids, share in (features[i] for i in check)])
    loss = {t: -np.log(softmax(logits / t)[np.arange(len(check)), y[check]] + 1e-12).mean() for t in np.geomspace(0.05, 20, 60)}
    temperature = float(min(loss, key=loss.get))
    p = softmax(logits / temperature)
    right = p.max(axis=1)[p.argmax(axis=1) == y[check]]
    least = float(np.quantile(right, lost)) if len(right) else 0.0
    return LanguageModel(languages, table.astype(np.float32), temperature, least)


def train(docs: DataFrame, per_language: int = 400, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit a model on about ``per_language`` of the texts of each language in ``docs``.

    Texts are chosen by a hash of their ids; those without a language, an id or a subword are
    left out. A text reaches the driver as at most 65,536 subwords. With no such text there is no model.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = F.lit(False)
    for language, n in counts.items():
        chosen = chosen | (F.col("lang") == language) & (draw < per_language / n)

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, value, language in zip(*batch.columns):
                found = np.zeros(BUCKETS, np.int64)
                for hashed, _, _ in subwords(pa.array([value.as_py()], pa.string())):
                    found += np.bincount(hashed, minlength=BUCKETS)
                ids = np.flatnonzero(found)
                if len(ids):
                    share = (found[ids] / found.sum()).astype("<f4")
                    yield pa.RecordBatch.from_pydict({"doc_id": [str(doc.as_py())], "lang": [language.as_py()], "ids": [ids.astype("<u2").tobytes()], "share": [share.tobytes()]})

    rows = sorted(labelled.where(chosen).mapInArrow(shares, "doc_id string, lang string, ids binary, share binary").collect(), key=lambda r: r["doc_id"])
    if not rows:
        return None
    features = [(np.frombuffer(r["ids"], "<u2").astype(np.int64), np.frombuffer(r["share"], "<f4").astype(np.float64)) for r in rows]
    return fit(features, [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", into: tuple[str, str, str] = ("lang_pred", "score", "accepted")) -> DataFrame:
    """``docs`` with the columns ``into``: language, score (0 to 1) and whether it is accepted, from the whole text alone.

    A text that is null or has no letter is `und`, scores 0 and is not accepted; nor is one that
    scores less than the model's least score. Without a model, every text is `und`. Columns of
    ``docs`` with these names are replaced.
    """
    if model is None:
        return docs.withColumns({into[0]: F.lit(UNKNOWN), into[1]: F.lit(0.0), into[2]: F.lit(False)})
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<at: int, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        at, score = broadcast.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(score)], ["at", "score"])

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    names = F.array(*[F.lit(x) for x in model.languages])
    found = docs.withColumn("__found", predict(F.col(text)))
    return found.withColumns({
        into[0]: F.when(has_letter, names[F.col("__found.at")]).otherwise(UNKNOWN),
        into[1]: F.when(has_letter, F.col("__found.score")).otherwise(0.0),
        into[2]: has_letter & (F.col("__found.score") >= model.least_score),
    }).drop("__found")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def identified_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
