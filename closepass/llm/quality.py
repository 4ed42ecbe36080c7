"""Quality scores by co-training: one classifier reads the text, the other what is known about the page.

Each view starts from the same labelled documents.  In every round each labels
all unlabelled documents that it is sure of, and the other learns from them.
Their calibrated log odds are then added up for all documents.  Tasks turn whole
texts into a few measures once; a round adds up what the unlabelled documents
say about the weights, so only sums of a fixed size reach the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.llm.labels import chosen_labels, held_out, label_share
from closepass.llm.tables import shuffle_partitions, stored
from closepass.llm.texts import PrefixHash, blocks, flat_texts, mix
from closepass.runtime import read_table

# About so many labelled documents of each label are learnt from at most.
SAMPLE_PER_CLASS = 2000
ROUNDS = 4
SURE = 0.95
BINS = 16
RIDGE = 1.0

CONTENT = ("upper", "digits", "marks", "shouts", "blanks", "word_length", "different_words", "other_letters", "lines", "line_length", "columns")
PAGE = ("lang", "source", "n_chars")
_CODES = {
    "upper": range(65, 91),
    "digits": range(48, 58),
    "marks": [b for b in range(33, 127) if not chr(b).isalnum()],
    "shouts": b"!?",
    "blanks": b" \t\n\r",
    "other_letters": range(128, 256),
}
_TABLES = {name: np.isin(np.arange(256), list(codes)) for name, codes in _CODES.items()}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return np.diff(sums[offsets]).astype(np.float64)


def _category(column: pa.Array) -> np.ndarray:
    """A bin for every value; null has its own."""
    values = column.dictionary_encode()
    code = np.array([zlib.crc32(str(v).encode()) % (BINS - 1) + 1 for v in values.dictionary.to_pylist()] + [0])
    return code[values.indices.fill_null(len(code) - 1).to_numpy(zero_copy_only=False)].astype(np.float64)


def measures(batch: pa.RecordBatch) -> np.ndarray:
    """The measures of both views, a row per document: CONTENT from the text, then PAGE from page metadata."""
    data, offsets = flat_texts(batch.column("text"))
    size = np.diff(offsets).astype(np.float64)
    out = {name: _per_text(table[data], offsets) / np.maximum(size, 1) for name, table in _TABLES.items()}
    inside = ~_TABLES["blanks"][data]
    edge = np.zeros(len(data), bool)
    edge[offsets[:-1][size > 0]] = True
    begins = np.flatnonzero(inside & (edge | np.append(True, ~inside[:-1])[: len(data)]))
    ends = np.flatnonzero(inside & np.append(~inside[1:] | edge[1:], True)[: len(data)]) + 1
    text = np.searchsorted(offsets, begins, "right") - 1
    words = np.bincount(text, minlength=len(size)).astype(np.float64)
    out["word_length"] = _per_text(inside, offsets) / np.maximum(words, 1)
    # A word's hash is bound to its text, so only repeats within a text are equal.
    bound = mix(PrefixHash(data).of(begins, ends) + mix(text.astype(np.uint64)))
    _, fresh = np.unique(bound, return_index=True)
    out["different_words"] = np.bincount(text[fresh], minlength=len(size)) / np.maximum(words, 1)
    lines = _per_text(data == 10, offsets) + 1
    declared = batch.column("n_chars").cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False)
    out |= {
        "lines": lines,
        "line_length": size / lines,
        "columns": _per_text(data == ord("|"), offsets) / lines,
        "lang": _category(batch.column("lang")),
        "source": _category(batch.column("source")),
        "n_chars": declared,
    }
    return np.column_stack([out[name] for name in (*CONTENT, *PAGE)])


@dataclass
class View:
    """An additive logistic model: each measure falls into a bin, and bins have weights."""

    names: tuple[str, ...]
    cuts: list[np.ndarray] = field(default_factory=list)
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))
    slope: float = 1.0
    offset: float = 0.0

    def prepare(self, x: np.ndarray) -> View:
        """Cut every measure into bins that hold as many of these documents each."""
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        for k, name in enumerate(self.names):
            self.cuts.append(np.arange(1, BINS) if name in ("lang", "source") else np.unique(np.quantile(x[:, k], steps)))
        return self

    def design(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros((len(x), len(self.names) * BINS + 1))
        for k, cuts in enumerate(self.cuts):
            out[np.arange(len(x)), k * BINS + np.searchsorted(cuts, x[:, k], "right")] = 1
        out[:, -1] = 1
        return out

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        design = self.design(x)
        self.weight = _logistic(design, y, weight, np.append(np.full(design.shape[1] - 1, RIDGE), 1e-3))

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.design(x) @ self.weight

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log odds of label 1 against its share."""
        return self.slope * self.raw(x) + self.offset


def _logistic(design: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    line = np.zeros(design.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (weight * (p - y)) + ridge * line
        line -= np.linalg.solve((design * (weight * p * (1 - p) + 1e-6)[:, None]).T @ design + np.diag(ridge), slope)
    return line


@dataclass
class QualityModel:
    content: View
    page: View
    prior: float  # log odds of label 1

    def score(self, x: np.ndarray) -> np.ndarray:
        if not len(self.content.weight):
            return np.full(len(x), 1 / (1 + np.exp(-self.prior)))
        cut = len(CONTENT)
        odds = self.prior + self.content.odds(x[:, :cut]) + self.page.odds(x[:, cut:])
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


# For each view, what the documents of label 0 and of label 1 add: their number, the slope and the curvature of the loss.
Sums = list[list[tuple[float, np.ndarray, np.ndarray]]]


def _loss(design: np.ndarray, label: int, line: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
    return float(len(p)), design.T @ (p - label), (design * (p * (1 - p) + 1e-6)[:, None]).T @ design


def taught(x: np.ndarray, views: list[View]) -> Sums:
    """What each view learns from the unlabelled documents ``x`` that the other one is sure of."""
    parts = x[:, : len(CONTENT)], x[:, len(CONTENT) :]
    designs = [view.design(part) for view, part in zip(views, parts)]
    chance = [1 / (1 + np.exp(-np.clip(d @ view.weight, -30, 30))) for d, view in zip(designs, views)]
    sure = [(chance[1 - k] <= 1 - SURE, chance[1 - k] >= SURE) for k in (0, 1)]
    return [[_loss(designs[k][sure[k][label]], label, views[k].weight) for label in (0, 1)] for k in (0, 1)]


def co_train(x: np.ndarray, y: np.ndarray, share: float, teach: Callable[[list[View]], Sums]) -> QualityModel:
    """Train both views on labelled documents ``x`` with labels ``y`` and on what ``teach`` adds up over unlabelled ones.

    Each round is one Newton step, in which all pseudo-labelled documents of a
    label count as much as all labelled ones at most, and none more than one of
    those.  A quarter of the labelled documents
    only serves to calibrate.  Without both labels every document gets the score
    ``share``.
    """
    share = min(max(share, 1e-4), 1 - 1e-4)
    model = QualityModel(View(CONTENT), View(PAGE), float(np.log(share / (1 - share))))
    if min((y == 0).sum(), (y == 1).sum()) < 4:
        return model
    cut = len(CONTENT)
    apart = np.arange(len(y)) % 4 == 0
    views = [(model.content.prepare(x[:, :cut]), slice(None, cut)), (model.page.prepare(x[:, cut:]), slice(cut, None))]
    known, labels = x[~apart], y[~apart]
    for view, part in views:
        balance = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
        view.fit(known[:, part], labels, balance[labels])
    for _ in range(ROUNDS):
        for (view, part), given in zip(views, teach([view for view, _ in views])):
            design = view.design(known[:, part])
            ridge = np.append(np.full(design.shape[1] - 1, RIDGE), 1e-3)
            slope, bend = ridge * view.weight, np.diag(ridge)
            for label in (0, 1):
                own, half = _loss(design[labels == label], label, view.weight), len(labels) / 2
                for (count, s, b), least in ((own, 1), (given[label], half)):
                    slope, bend = slope + s * half / max(count, least), bend + b * half / max(count, least)
            view.weight = view.weight - np.linalg.solve(bend, slope)
    test = y[apart]
    even = len(test) / 2 / np.maximum(np.bincount(test, minlength=2), 1)
    raw = np.column_stack([view.raw(x[apart][:, part]) for view, part in views] + [np.ones(len(test))])
    # Both views together, so that what they agree on does not count twice.
    line = _logistic(raw, test, even[test], np.array([0.1, 0.1, 0.1]))
    model.content.slope, model.page.slope, model.content.offset = (float(v) for v in line)
    return model


def measure_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``measures`` of every document's whole text and page; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = flat_texts(batch.column("text"))
            for a, b in blocks(offsets):
                part = batch.slice(a, b - a)
                values = pa.FixedSizeListArray.from_arrays(pa.array(measures(part).ravel()), len(CONTENT) + len(PAGE))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), values.cast(pa.list_(pa.float64()))], ["doc_id", "measures"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("measures", T.ArrayType(T.DoubleType()))])
    return docs.select("doc_id", "text", "lang", "source", "n_chars").mapInArrow(run, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(CONTENT) + len(PAGE))


def _added_up(pool: DataFrame, views: list[View]) -> Sums:
    """:func:`taught` over all documents of ``pool``, added up in two steps, as every task returns all sums."""
    sizes = [len(view.weight) for view in views for _ in (0, 1)]
    shared = pool.sparkSession.sparkContext.broadcast(views)

    def learn_from(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(1 + n + n * n for n in sizes))
        for batch in batches:
            sums = taught(_matrix(batch.column(0)), shared.value)
            total += np.concatenate([np.concatenate([[c], s, b.ravel()]) for of_view in sums for c, s, b in of_view])
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.asarray(row.as_py()) for batch in batches for row in batch.column(0)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array([np.sum(rows, 0)])], ["sums"])

    groups = max(1, int(shuffle_partitions(pool.sparkSession) ** 0.5))
    rows = pool.select("measures").mapInArrow(learn_from, "sums array<double>").repartition(groups).mapInArrow(add, "sums array<double>")
    total = np.sum([np.asarray(r.sums) for r in rows.collect()] or [np.zeros(sum(1 + n + n * n for n in sizes))], 0)
    out, at = [], 0
    for n in sizes:
        out.append((total[at], total[at + 1 : at + 1 + n], total[at + 1 + n : at + 1 + n + n * n].reshape(n, n)))
        at += 1 + n + n * n
    return [out[:2], out[2:]]


def learn(measured: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from up to about SAMPLE_PER_CLASS documents of each label, and from all documents without a label."""
    chosen = F.broadcast(chosen_labels(labels, "quality", SAMPLE_PER_CLASS))
    sample = measured.join(chosen, "doc_id").withColumn("place", F.xxhash64("doc_id")).toArrow()
    sample = sample.sort_by([("place", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    pool = stored(measured.join(labels.select("doc_id"), "doc_id", "left_anti"), "unlabelled")
    x = _matrix(sample.column("measures").combine_chunks())
    return co_train(x, sample.column("label").to_numpy().astype(int), label_share(labels, "quality"), lambda views: _added_up(pool, views))


def score_measured(measured: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``quality``, from 0 to 1, of every measured document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(_matrix(batch.column(1))))], ["doc_id", "quality"])

    schema = T.StructType([measured.schema["doc_id"], T.StructField("quality", T.DoubleType())])
    return measured.select("doc_id", "measures").mapInArrow(run, schema)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is worth keeping (0.5 or more)."""
    measured = stored(measure_documents(read_table(spark, tables_dir, "documents")), "measures")
    model = learn(measured, read_table(spark, tables_dir, "labels"))
    return score_measured(measured, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).alias("kept"),
    )
