"""Toxicity scores from subword vectors, so that unseen misspellings share what is known of their parts.

A word is the mean of the vectors of its character n-grams and of itself, a
text the mean of its words, and a linear softmax layer on top gives the score.
How many texts of each label hold an n-gram is counted over many labelled texts;
the counts choose the n-grams that get a vector and where it starts, so one too
rare for the smaller sample is known too.  Vectors and layer are then trained
together with numpy on that sample, of which only the n-grams that count leave
the tasks.  Both samples are of whole texts.  For scoring, both fold into one number per
n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.llm.labels import chosen_labels, held_out, label_share
from closepass.llm.texts import PrefixHash, blocks, flat_texts, mix, spread
from closepass.llm.words import Words, read_words
from closepass.runtime import read_table

# About so many documents of each label are used at most: to count n-grams, and to train on.
COUNTED_PER_CLASS = 100_000
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.3

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 20
DIMENSIONS = 8
STEPS = 60
RATE = 0.05
# An n-gram is learnt if it is in so many texts, and if the labels differ in it by so many standard errors.
LEAST_TEXTS = 3
CLEAR = 4.5
# Texts whose n-grams are counted at a time while learning.
FIT_TEXTS = 200

def subwords(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each different word, and the number of them per word."""
    prefix = PrefixHash(words.data)
    is_lead = (words.data & 0xC0) != 0x80
    lead = np.append(np.flatnonzero(is_lead), len(words.data))
    char = np.cumsum(is_lead) - 1
    first, last = char[words.start] - 1, char[words.end] + 1  # with the blank on either side
    grams, owner = [prefix.of(words.start, words.end)], [np.arange(len(first))]
    for n in NGRAMS:
        count = np.maximum(last - first - n + 1, 0)
        begin = spread(first, count)
        grams.append(prefix.of(lead[begin], lead[begin + n]) + np.uint64(n))
        owner.append(np.repeat(np.arange(len(first)), count))
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    bucket = (mix(np.concatenate(grams)) >> np.uint64(44)).astype(np.int64) % BUCKETS
    return bucket[order], np.bincount(owner, minlength=len(first))


@dataclass
class ToxicityModel:
    """``weight`` of each n-gram bucket, and the line that turns a text's mean weight into log odds."""

    weight: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        words, count = read_words(texts)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.mean_weight(words, count) + self.offset, -30, 30)))

    def mean_weight(self, words: Words, count: int) -> np.ndarray:
        if not len(words.word):
            return np.zeros(count)
        bucket, size = subwords(words)
        of_word = np.add.reduceat(self.weight[bucket].astype(np.float64), np.cumsum(size) - size) / size
        total = np.bincount(words.text, of_word[words.word], count)
        return total / np.maximum(np.bincount(words.text, minlength=count), 1)


def _text_shares(words: Words, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's different n-gram buckets, and the share of the text that each makes up."""
    bucket, size = subwords(words)
    pair, times = np.unique(words.text * len(size) + words.word, return_counts=True)
    text, word = pair // len(size), pair % len(size)
    share = times / np.bincount(words.text, minlength=count)[text] / size[word]
    at = spread((np.cumsum(size) - size)[word], size[word])
    key = np.repeat(text, size[word]) * BUCKETS + bucket[at]
    order = np.argsort(key, kind="stable")
    key, begin = np.unique(key[order], return_index=True)
    share = np.add.reduceat(np.repeat(share, size[word])[order], begin)
    return (key // BUCKETS).astype(np.int32), (key % BUCKETS).astype(np.int32), share.astype(np.float32)


def count_texts(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """How many of the texts of label 0 and of label 1 hold each n-gram bucket."""
    held = np.zeros((2, BUCKETS), np.int64)
    _, offsets = flat_texts(texts)
    for a, b in blocks(offsets, texts=FIT_TEXTS):
        words, count = read_words(texts.slice(a, b - a))
        if len(words.word):
            text, bucket, _ = _text_shares(words, count)
            for value in (0, 1):
                held[value] += np.bincount(bucket[labels[a + text] == value], minlength=BUCKETS)
    return held


def telling_ngrams(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that tell the labels apart in the counted texts, and the log odds of label 1 in each."""
    chosen = chosen_labels(labels, "toxic", COUNTED_PER_CLASS)
    each = {r.label: r["count"] for r in chosen.groupBy("label").count().collect()}
    if len(each) < 2:
        return np.zeros(0, np.int64), np.zeros(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            held += count_texts(batch.column(0).fill_null(""), batch.column(1).to_numpy(zero_copy_only=False))
        bucket = np.flatnonzero(held.sum(0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, held[0, bucket], held[1, bucket])], ["bucket", "held0", "held1"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ids and labels of 2 * COUNTED_PER_CLASS rows
    counts = found.select("text", "label").mapInArrow(run, "bucket long, held0 long, held1 long")
    counts = counts.groupBy("bucket").agg(F.sum("held0").alias("held0"), F.sum("held1").alias("held1"))
    total = each[0] + each[1]
    common = (F.col("held0") + F.col("held1")) / total
    noise = F.sqrt(F.greatest(common * (1 - common), F.lit(1 / total)) * (1 / each[0] + 1 / each[1]))
    telling = F.abs(F.col("held1") / each[1] - F.col("held0") / each[0]) >= CLEAR * noise
    rows = counts.filter(telling & (F.col("held0") + F.col("held1") >= LEAST_TEXTS)).toPandas().sort_values("bucket")  # BUCKETS rows at most
    odds = np.log((rows.held1 + 0.5) / (each[1] + 1)) - np.log((rows.held0 + 0.5) / (each[0] + 1))
    return rows.bucket.to_numpy(np.int64), odds.to_numpy(np.float64)


@dataclass
class Sample:
    """Labels of the texts to train on, and the known n-grams of each with their shares of the text."""

    label: np.ndarray
    text: np.ndarray
    gram: np.ndarray
    share: np.ndarray


def known_shares(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_text_shares`, for the buckets ``known``, given by their places in it."""
    place = np.full(BUCKETS, -1, np.int32)
    place[known] = np.arange(len(known))
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for a, b in blocks(flat_texts(texts)[1], texts=FIT_TEXTS):
        words, count = read_words(texts.slice(a, b - a))
        if len(words.word):
            text, bucket, share = _text_shares(words, count)
            kept = place[bucket] >= 0
            parts.append((text[kept] + np.int32(a), place[bucket[kept]], share[kept]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def training_sample(docs: DataFrame, labels: DataFrame, known: np.ndarray) -> Sample:
    """The sample to train on; of a text only its known n-grams reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, gram, share = known_shares(batch.column(2).fill_null(""), known)
            ends = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (gram, share)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["doc_id", "label", "gram", "share"])

    chosen = F.broadcast(chosen_labels(labels, "toxic", SAMPLE_PER_CLASS))
    found = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.col("label").cast("int"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = found.mapInArrow(run, f"doc_id {id_type}, label int, gram array<int>, share array<float>").toArrow().sort_by("doc_id")
    gram, share = (rows.column(c).combine_chunks() for c in ("gram", "share"))
    sizes = np.diff(gram.offsets.to_numpy())
    return Sample(
        rows.column("label").to_numpy().astype(np.int64),
        np.repeat(np.arange(len(sizes)), sizes),
        gram.flatten().to_numpy(),
        share.flatten().to_numpy(),
    )


def _weighted_sums(source: np.ndarray, target: np.ndarray, weight: np.ndarray, size: int):
    """A function that adds up rows of a matrix: ``out[target] += weight * matrix[source]``."""
    order = np.argsort(target, kind="stable")
    present, start = np.unique(target[order], return_index=True)
    source, weight = source[order], weight[order]

    def apply(matrix: np.ndarray) -> np.ndarray:
        out = np.zeros((size, matrix.shape[1]))
        if len(start):
            for i, column in enumerate(np.ascontiguousarray(matrix.T)):  # one at a time, to save memory
                out[present, i] = np.add.reduceat(column[source] * weight, start)
        return out

    return apply


def fit(sample: Sample, share: float, known: np.ndarray, known_odds: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train n-gram vectors and softmax layer together.

    ``share``: how common label 1 is among all documents; the sample may hold
    another mix.  Only the n-gram buckets ``known`` get a vector.  It starts from
    their log odds ``known_odds`` and stays there if no text of the sample has it.
    Without both labels every text gets the score ``share``.
    """
    labels = sample.label
    share = min(max(share, 1e-4), 1 - 1e-4)
    model = ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    count = len(labels)
    part = sample.share * 50  # telling words are few in a text, so its mean is small
    to_texts = _weighted_sums(sample.gram, sample.text, part, count)
    to_grams = _weighted_sums(sample.text, sample.gram, part, len(known))

    rng = np.random.default_rng(seed)
    vectors, layer, bias = rng.normal(0, 0.01, (len(known), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    apart = layer[:, 1] - layer[:, 0]
    vectors += known_odds[:, None] * apart / (apart @ apart)
    target = np.eye(2)[labels]
    balance = (1 / target.sum(0))[labels][:, None] / 2
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (vectors, layer, bias)]
    for step in range(1, STEPS + 1):
        hidden = to_texts(vectors)
        odds = hidden @ layer + bias
        chance = np.exp(odds - odds.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - target) * balance
        slopes = (to_grams(error @ layer.T) + 1e-5 * vectors, hidden.T @ error, error.sum(0))
        for values, slope, (mean, square) in zip((vectors, layer, bias), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weight[known] = vectors @ (layer[:, 1] - layer[:, 0])
    mean_weight = np.bincount(sample.text, sample.share * model.weight[known][sample.gram], count)
    _calibrate(model, mean_weight, labels, share)
    return model


def _calibrate(model: ToxicityModel, raw: np.ndarray, labels: np.ndarray, share: float) -> None:
    """Fit the line from mean weight to log odds with each label weighted as common as it is."""
    centre, width = raw.mean(), raw.std() + 1e-9
    x = np.column_stack([(raw - centre) / width, np.ones(len(raw))])
    weight = np.where(labels == 1, share / (labels == 1).sum(), (1 - share) / (labels == 0).sum())
    line = np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + 1e-3 * line * [1, 0]
        line -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-6]), slope)
    model.slope, model.offset = float(line[0] / width), float(line[1] - line[0] * centre / width)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from labelled texts that are not held out, COUNTED_PER_CLASS and SAMPLE_PER_CLASS of each label at most."""
    known, odds = telling_ngrams(docs, labels)
    return fit(training_sample(docs, labels, known), label_share(labels, "toxic"), known, odds)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``toxicity``, from 0 to 1, of the whole text.

    Only the text counts.  A null or empty text, or one without words, gets
    the score of a text that holds no known word.  A column that is already
    called ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of BUCKETS n-grams

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            _, offsets = flat_texts(texts)
            scores = [np.zeros(0)]
            for a, b in blocks(offsets):
                scores.append(shared.value.score(texts.slice(a, b - a).fill_null("")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "toxicity"])

    rest = docs.drop("toxicity")
    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs.select("doc_id", "text"), learn(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
