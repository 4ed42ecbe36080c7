"""Language of a text by character language models, one for each language.

Characters are predicted from the three before them with interpolated
Kneser-Ney smoothing.  Spark counts the character sequences of every labelled
text and turns the counts into probabilities.  Each model is a set of sorted
arrays of hashed sequences and their log probabilities; hashing bounds its size.
A text gets the language whose model needs the fewest nats a character.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.llm.tables import stored
from closepass.llm.texts import blocks, flat_texts
from closepass.runtime import read_table

ORDER = 4
# A character takes so many bits in a sequence; those beyond share classes.
CHAR_BITS = 15
# Sequences of one length are hashed to so many places, so a language takes at most 8 * ORDER * 8 * PLACES bytes.
PLACES = 4_194_301
# Sequences that a task counts before it hands them on.
HELD_SEQUENCES = 1 << 20
# One learnt document in ten only calibrates the scores; the others are counted.
CALIBRATION_FOLDS = 10
# Share of a language's own texts that may cost more nats a character than its limit.
BEYOND_LIMIT = 0.001
UNKNOWN = "und"
# Width of a bin when calibration counts documents by cost and by lead.
STEP = 0.1

FOLDS, HELD_OUT_FOLD = 3, 1


def held_out(doc_id: Column) -> Column:
    """One row in three, chosen by the checksum of its id, is never learnt from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


@cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Class of every character, and whether it is a letter.

    Letters and marks go by their lower case.  All else separates words: class 0.
    """
    classes, letter = np.zeros(0x110000, np.int64), np.zeros(0x110000, bool)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            low = chr(code).lower()
            classes[code] = max(ord(low[0]) & ((1 << CHAR_BITS) - 1), 1)
            letter[code] = kind == "L"
    return classes, letter


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 texts end to end, and the offsets of the texts among them."""
    is_lead = (data & 0xC0) != 0x80
    at = np.flatnonzero(is_lead)
    code = data[at].astype(np.int64)
    longer = np.flatnonzero(code >= 0xC0)
    rest = np.concatenate([data & 0x3F, np.zeros(3, np.uint8)]).astype(np.int64)
    first, place = code[longer], at[longer]
    two = (first & 0x1F) << 6 | rest[place + 1]
    three = (first & 0x0F) << 12 | rest[place + 1] << 6 | rest[place + 2]
    four = (first & 0x07) << 18 | rest[place + 1] << 12 | rest[place + 2] << 6 | rest[place + 3]
    code[longer] = np.minimum(np.select([first < 0xE0, first < 0xF0], [two, three], four), 0x10FFFF)
    return code, np.concatenate([[0], np.cumsum(is_lead)])[offsets]


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every character with the three before it as one number, the text of each, and whether a text has a letter.

    Anything between words counts as one blank, and a text begins after blanks.
    """
    classes, letter = _character_classes()
    code, ends = _characters(data, offsets)
    kind = classes[code]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
    starts_text = np.ones(len(kind), bool)
    starts_text[1:] = text[1:] != text[:-1]
    before = np.concatenate([[0], kind[:-1]])[: len(kind)]
    kept = (kind != 0) | ((before != 0) & ~starts_text)
    has_letter = np.bincount(text[letter[code]], minlength=len(offsets) - 1) > 0
    kind, text = kind[kept], text[kept]
    out = kind.copy()
    for back in range(1, ORDER):
        same = np.zeros(len(kind), bool)
        same[back:] = text[back:] == text[:-back]
        out |= np.where(same, np.roll(kind, back), 0) << (back * CHAR_BITS)
    return out, text, has_letter


def count_sequences(docs: DataFrame) -> DataFrame:
    """How often each language's texts hold each sequence: ``lang``, ``gram`` and ``n`` for ``lang`` and ``text``."""

    def total(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        gram, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return gram, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows(held: dict[str, list]) -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            gram, n = total(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            names, own = np.unique(np.array(batch.column(0).to_pylist(), object), return_inverse=True)
            data, offsets = flat_texts(batch.column(1))
            for a, b in blocks(offsets):
                gram, text, _ = sequences(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                spoken = own[a + text]
                for i in np.unique(spoken):
                    held.setdefault(names[i], []).append(np.unique(gram[spoken == i], return_counts=True))
            if sum(len(g) for parts in held.values() for g, _ in parts) > HELD_SEQUENCES:
                held = {lang: [total(parts)] for lang, parts in held.items()}
                if sum(len(parts[0][0]) for parts in held.values()) > HELD_SEQUENCES:
                    yield from rows(held)
                    held = {}
        yield from rows(held)

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def smoothed(counts: DataFrame) -> DataFrame:
    """Interpolated Kneser-Ney models of all languages from the counts of their longest sequences.

    Returns ``lang``, ``length``, ``place`` and two logarithms: ``chance`` of the
    last character after the others, null if the row is only known as a
    context; and ``back``, what is left for characters not seen after it, null
    if nothing followed.  Below the longest sequences, a count is the number of
    different characters that precede a sequence.
    """
    orders = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (k * CHAR_BITS)) - 1).alias("gram")
        orders[k] = orders[k + 1].select("lang", shorter).groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    lower, found = None, []
    for k in range(1, ORDER + 1):
        context = Window.partitionBy("lang", "context")
        single, double = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        # Every language has a discount for each length: a handful of rows.
        discounts = orders[k].groupBy("lang").agg(((single + 0.5) / (single + 2 * double + 1)).alias("discount"))
        rows = (
            orders[k]
            .withColumn("context", F.shiftright("gram", CHAR_BITS))
            .withColumns({"total": F.sum("n").over(context), "kinds": F.count(F.lit(1)).over(context)})
            .join(discounts, "lang")
            .withColumn("left", F.col("discount") * F.col("kinds") / F.col("total"))
        )
        if k == 1:
            shorter_chance = 1 / (F.col("kinds") + 1)
        else:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND((1 << ((k - 1) * CHAR_BITS)) - 1)).join(
                lower.select("lang", F.col("gram").alias("suffix"), F.col("chance").alias("shorter")), ["lang", "suffix"]
            )
            shorter_chance = F.col("shorter")
        chance = (F.col("n") - F.col("discount")) / F.col("total") + F.col("left") * shorter_chance
        lower = stored(rows.select("lang", "gram", "context", "left", chance.alias("chance")), f"order{k}")
        nothing = F.lit(None).cast("double")
        found.append(lower.select("lang", F.lit(k).alias("length"), "gram", F.log("chance").alias("chance"), nothing.alias("back")))
        contexts = lower.groupBy("lang", "context").agg(F.log(F.max("left")).alias("back"))
        found.append(
            contexts.select("lang", F.lit(k - 1).alias("length"), F.col("context").alias("gram"), nothing.alias("chance"), "back")
        )
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    place = F.pmod("gram", F.lit(PLACES)).cast("int").alias("place")
    return every.groupBy("lang", "length", place).agg(F.max("chance").alias("chance"), F.max("back").alias("back"))


@dataclass
class LanguageModels:
    """For each language and length, sorted places with the two logarithms of :func:`smoothed`."""

    names: list[str]
    arrays: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]
    # Logistic line from the lead over the second language to the chance of being right.
    line: tuple[float, float] = (1.0, 0.0)
    # Nats a character that texts of a language hardly ever exceed.
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def chances(self, grams: np.ndarray, language: int) -> np.ndarray:
        """Log probability of the last character of each sequence after the others."""
        out, open_ = np.zeros(len(grams)), np.arange(len(grams))
        for length in range(ORDER, -1, -1):
            places, chance, back = self.arrays[language][length]
            if length < ORDER and len(open_):  # the sequence above was not seen: back off from its context
                context = (grams[open_] >> CHAR_BITS) & ((1 << (length * CHAR_BITS)) - 1)
                out[open_] += np.nan_to_num(_find(places, back, context))
            if length == 0:
                out[open_] -= CHAR_BITS * np.log(2)  # a character that the language never had
                break
            value = _find(places, chance, grams[open_] & ((1 << (length * CHAR_BITS)) - 1))
            seen = ~np.isnan(value)
            out[open_[seen]] += value[seen]
            open_ = open_[~seen]
        return out

    def costs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Nats a character of every text in each language, its number of characters, and whether it has a letter."""
        count = len(offsets) - 1
        gram, text, has_letter = sequences(data, offsets)
        different, which = np.unique(gram, return_inverse=True)
        size = np.bincount(text, minlength=count)
        out = np.zeros((count, len(self.names)))
        for i in range(len(self.names)):
            out[:, i] = -np.bincount(text, self.chances(different, i)[which], count) / np.maximum(size, 1)
        return out, size, has_letter


def _find(places: np.ndarray, values: np.ndarray, grams: np.ndarray) -> np.ndarray:
    if not len(places):
        return np.full(len(grams), np.nan)
    place = grams % PLACES
    at = np.minimum(np.searchsorted(places, place), len(places) - 1)
    return np.where(places[at] == place, values[at], np.nan)


def _score(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` with ``found``: the cheapest language, its cost, its lead in nats over the second, whether a letter is there."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kinds = T.StructType.fromDDL("language int, cost double, lead double, letters boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            data, offsets = flat_texts(batch.column(batch.schema.get_field_index("text")))
            parts = [(np.zeros(0, np.int32), np.zeros(0), np.zeros(0), np.zeros(0, bool))]
            for a, b in blocks(offsets):
                cost, size, letters = models.costs(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                best = cost.argmin(1)  # of equal ones the first name
                ranked = np.sort(cost, 1)
                lead = (ranked[:, 1] - ranked[:, 0]) * size if len(models.names) > 1 else np.zeros(b - a)
                parts.append((best.astype(np.int32), ranked[:, 0], lead, letters))
            found = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], kinds.fieldNames())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "found"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("found", kinds)]))


def _calibrate(models: LanguageModels, docs: DataFrame) -> None:
    """Fit the line from lead to certainty, and each language's limit, on labelled ``docs`` that were not counted."""
    names = F.array(*[F.lit(n) for n in models.names])
    binned = _score(docs, models).filter("found.letters").select(
        "lang",
        (F.get(names, F.col("found.language")) == F.col("lang")).alias("right"),
        F.floor(F.log1p("found.lead") / STEP).alias("lead"),
        F.floor(F.col("found.cost") / STEP).alias("cost"),
    )
    bins = binned.groupBy("lang", "right", "lead", "cost").count().toPandas()  # costs and log leads have few bins
    models.limits = np.full(len(models.names), np.inf)
    for i, name in enumerate(models.names):
        own = bins[bins.right & (bins.lang == name)].groupby("cost")["count"].sum()
        if len(own):
            within = own.cumsum() >= (1 - BEYOND_LIMIT) * own.sum()
            models.limits[i] = (within.idxmax() + 1) * STEP
    leads = bins.assign(good=bins.right * bins["count"]).groupby("lead")[["count", "good"]].sum()
    # One right and one wrong text without any lead keep the line finite if all are right.
    x = np.column_stack([np.append((leads.index + 0.5) * STEP, 0), np.ones(len(leads) + 1)])
    n, good = np.append(leads["count"], 2.0), np.append(leads.good, 1.0)
    line = np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (n * p - good) + 1e-3 * line
        line -= np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    models.line = float(line[0]), float(line[1])


def learn(docs: DataFrame) -> LanguageModels:
    """Models of all languages of ``docs`` with ``doc_id``, ``text`` and ``lang``; rows without a language don't count.

    Languages are expected to be few, as every worker holds the models of all.
    """
    known = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    calibrates = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_FOLDS)) == 0, F.lit(False))
    counts = stored(count_sequences(known.filter(~calibrates)), "sequences")
    rows = smoothed(counts).toArrow()  # at most (ORDER + 1) * PLACES for each language
    lang = rows.column("lang").to_numpy()
    length, place = rows.column("length").to_numpy(), rows.column("place").to_numpy()
    chance, back = (rows.column(c).to_numpy().astype(np.float32) for c in ("chance", "back"))
    names = sorted(set(lang))
    models = LanguageModels(names, [])
    for name in names:
        of_name = lang == name
        parts = []
        for k in range(ORDER + 1):
            own = np.flatnonzero(of_name & (length == k))
            own = own[np.argsort(place[own])]
            parts.append((place[own], chance[own], back[own]))
        models.arrays.append(parts)
    if names:
        _calibrate(models, known.filter(calibrates))
    return models


def identify(docs: DataFrame, models: LanguageModels, reject: bool = True, certainty: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, the chance from 0 to 1 that it is right.

    Only the text counts.  ``und`` with score 0 stands for a null text, one
    without a letter, and any text if no language was learnt.  With ``reject`` it
    also stands for texts that are less certain than ``certainty`` or cost more
    than nearly all texts of their language do, as in a language that was never
    learnt.  Columns of these names, or called ``found``, are replaced.
    """
    rest = docs.drop("lang_pred", "score", "found")
    if not models.names:
        return rest.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    slope, offset = models.line
    names = F.array(*[F.lit(n) for n in models.names])
    limit = F.get(F.array(*[F.lit(float(x)) for x in models.limits]), F.col("found.language"))
    sure = 1 / (1 + F.exp(-(F.lit(slope) * F.log1p("found.lead") + F.lit(offset))))
    told = F.col("found.letters")
    scored = _score(rest, models).withColumn("score", F.when(told, sure).otherwise(F.lit(0.0)))
    if reject:
        told = told & (F.col("score") >= certainty) & (F.col("found.cost") <= limit)
    name = F.when(told, F.get(names, F.col("found.language"))).otherwise(F.lit(UNKNOWN))
    return scored.withColumn("lang_pred", name).select(*rest.columns, "lang_pred", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    models = learn(docs.filter(~held_out(F.col("doc_id"))))
    named = identify(docs.select("doc_id", "text"), models, reject=False)
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
