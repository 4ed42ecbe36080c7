"""Ranked search for words, exact, with hashed maxima that rule most documents out.

What a word adds to a document's score is its weight, which only the corpus
decides, times its impact, which only the document decides.  Every document
folds the impacts of its words into a short row of numbers: a word is hashed to
one of them, and each keeps its largest impact.  Looking up the words of a query
there gives more than the true score or exactly that.  So documents are scored
exactly from the largest such bound on, until no bound can reach the best ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.tables import stored
from closepass.llm.texts import blocks, flat_texts, mix, spread
from closepass.llm.words import read_words
from closepass.runtime import read_table

HITS = 10
# Maxima that a document keeps; more of them make closer bounds and longer rows.
MAXIMA = 1024
# Documents bounded at a time, queries sent to the workers at a time, and documents scored exactly at first.
DOCUMENT_BLOCK = 4096
QUERY_BLOCK = 1024
FIRST_SCORED = 32

# The result of benchmark_hits, for an engine that can score every document for every item.
BENCHMARK_HITS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS total FROM sizes),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM counts, corpus GROUP BY term
), norms AS (SELECT doc_id, 100 - 75 + ((75 * n * docs) // total) AS m FROM sizes, corpus),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), scored AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m))) AS BIGINT) AS score
  FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER w AS INTEGER) AS rank, doc_id, score
FROM scored WHERE score > 0
WINDOW w AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER w <= 10
"""


def count_terms(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``rows`` with the words of ``text``.

    ``n``: words with repeats; ``terms``: 64-bit hashes of the different ones;
    ``times``: how often each occurs.  Words are runs of ASCII letters and digits
    and of characters beyond ASCII; only A to Z lose their case.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(columns)).fill_null("")
            for a, b in blocks(flat_texts(texts)[1]):
                words, count = read_words(texts.slice(a, b - a), pc.ascii_lower)
                pair, times = np.unique(words.text * max(len(words.hash), 1) + words.word, return_counts=True)
                text, word = np.divmod(pair, max(len(words.hash), 1))
                ends = np.searchsorted(text, np.arange(count + 1)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(ends, pa.array(x)) for x in (words.hash[word].view(np.int64), times.astype(np.int32))
                ]
                own = [batch.column(i).slice(a, b - a) for i in range(len(columns))]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(np.bincount(words.text, minlength=count)), *lists], [*columns, "n", "terms", "times"]
                )

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in columns)
    return rows.select(*columns, "text").mapInArrow(run, kinds + "n long, terms array<long>, times array<int>")


@dataclass
class Queries:
    """A block of queries over a sorted vocabulary, with the totals of the corpus that is searched."""

    key: np.ndarray
    vocabulary: np.ndarray
    terms: list[np.ndarray]  # places in the vocabulary
    weights: list[np.ndarray]  # of each term, times its repeats in the query
    documents: int
    words: int

    def looked_up(self) -> np.ndarray:
        """What each of a document's maxima counts for each query."""
        table = np.zeros((len(self.key), MAXIMA))
        for row, terms, weights in zip(table, self.terms, self.weights):
            np.add.at(row, _fold(self.vocabulary[terms]), weights)
        return table


def _fold(terms: np.ndarray) -> np.ndarray:
    return (mix(terms.view(np.uint64)) % np.uint64(MAXIMA)).astype(np.int64)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]], offsets - offsets[0]


class BestDocuments:
    """The best documents of every query among those seen so far."""

    def __init__(self, queries: Queries, hits: int):
        self.queries, self.hits, self.table = queries, hits, queries.looked_up()
        self.score = [np.zeros(0, np.int64) for _ in queries.key]
        self.doc = [np.zeros(0, np.int64) for _ in queries.key]
        self.scored = 0

    def _least(self, q: int) -> int:
        """The score that another document has to reach."""
        return max(1, int(self.score[q][-1])) if len(self.score[q]) == self.hits else 1

    def see(self, doc: np.ndarray, n: np.ndarray, terms: np.ndarray, times: np.ndarray, ends: np.ndarray) -> None:
        """Take in a block of documents; ``ends`` are the offsets of their ``terms`` and ``times``."""
        asked = self.queries
        norm = 25 + (75 * n * asked.documents) // max(asked.words, 1)
        owner = np.repeat(np.arange(len(doc)), np.diff(ends))
        times = times.astype(np.int64)
        impact = (1_000_000_000 * times) // (1000 * times + 8 * norm[owner])
        maxima = np.zeros((MAXIMA, len(doc)))
        np.maximum.at(maxima.reshape(-1), _fold(terms) * len(doc) + owner, impact.astype(np.float64))
        bounds = self.table @ maxima  # whole numbers below 2**53, so exact

        place = np.minimum(np.searchsorted(asked.vocabulary, terms), max(len(asked.vocabulary) - 1, 0))
        shared = np.flatnonzero(asked.vocabulary[place] == terms) if len(asked.vocabulary) else np.zeros(0, np.int64)
        place, impact = place[shared], impact[shared]
        ends = np.searchsorted(shared, ends)
        weight = np.zeros(len(asked.vocabulary), np.int64)
        for q in range(len(asked.key)):
            able = np.flatnonzero(bounds[q] >= self._least(q))
            able = able[np.argsort(-bounds[q, able], kind="stable")]
            weight[asked.terms[q]] = asked.weights[q]
            first, size = 0, FIRST_SCORED
            while first < len(able) and bounds[q, able[first]] >= self._least(q):
                some = able[first : first + size]
                held = ends[some + 1] - ends[some]
                at = spread(ends[some], held)
                score = np.bincount(np.repeat(np.arange(len(some)), held), weight[place[at]] * impact[at], len(some))
                self._add(q, score.astype(np.int64), doc[some])
                self.scored += len(some)
                first, size = first + size, 2 * size
            weight[asked.terms[q]] = 0

    def _add(self, q: int, score: np.ndarray, doc: np.ndarray) -> None:
        good = score >= self._least(q)
        score, doc = np.append(self.score[q], score[good]), np.append(self.doc[q], doc[good])
        best = np.lexsort((doc, -score))[: self.hits]
        self.score[q], self.doc[q] = score[best], doc[best]


def _block_of_queries(asked: DataFrame, index: DataFrame, documents: int, words: int) -> Queries:
    """Up to about QUERY_BLOCK counted queries with the weights of their words in the corpus."""
    rows = asked.toArrow()
    terms, ends = _lists(rows.column("terms").combine_chunks())
    times, _ = _lists(rows.column("times").combine_chunks())
    vocabulary, place = np.unique(terms, return_inverse=True)
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            found = _lists(batch.column(0))[0]
            at = np.minimum(np.searchsorted(shared.value, found), len(held) - 1)
            held += np.bincount(at[shared.value[at] == found], minlength=len(held))
        term = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(held[term])], ["term", "held"])

    held_by = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        counts = index.select("terms").mapInArrow(holding, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
        counts = counts.toArrow()  # a row for each word of the queries at most
        held_by[counts.column("term").to_numpy()] = counts.column("held").to_numpy()
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * held_by + 1))).astype(np.int64)
    each = list(zip(ends, ends[1:]))
    return Queries(
        rows.column("query_key").to_numpy(), vocabulary, [place[a:b] for a, b in each],
        [weight[place[a:b]] * times[a:b] for a, b in each], documents, words,
    )


def search(docs: DataFrame, queries: DataFrame, hits: int = HITS) -> DataFrame:
    """The ``hits`` documents with the highest scores for every query: all columns of ``queries``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``; only documents with a score above 0
    count, ties go to the smaller id.  A null text has no words; documents
    without an id count in the statistics but are never found.  Equal rows of
    ``queries`` count once.  Columns of ``queries`` named like results, or ``query_key``, are
    replaced.

    The words of every document are counted once and kept.  Queries go to the
    workers in blocks, each worker keeps the best documents of its part, and
    only those are ranked against each other.
    """
    spark = docs.sparkSession
    index = stored(count_terms(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"), "terms")
    totals = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("words")).first()
    queries = queries.distinct()
    keyed = queries.withColumn("query_key", F.xxhash64(*queries.columns))
    asked = stored(count_terms(keyed, "query_key"), "queries")
    count = -(-asked.count() // QUERY_BLOCK)
    found = spark.createDataFrame([], "query_key long, doc_id long, score long")
    for i in range(count):
        block = _block_of_queries(
            asked.filter(F.pmod("query_key", F.lit(count)) == i), index, totals.documents, totals.words
        )
        shared = spark.sparkContext.broadcast(block)

        def best(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = BestDocuments(shared.value, hits)
            for batch in batches:
                doc, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                (terms, ends), (times, _) = _lists(batch.column(2)), _lists(batch.column(3))
                for a in range(0, len(doc), DOCUMENT_BLOCK):
                    b = min(a + DOCUMENT_BLOCK, len(doc))
                    part = slice(ends[a], ends[b])
                    state.see(doc[a:b], n[a:b], terms[part], times[part], ends[a : b + 1] - ends[a])
            held = [len(x) for x in state.score]
            columns = [np.repeat(shared.value.key, held), np.concatenate([[], *state.doc]), np.concatenate([[], *state.score])]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["query_key", "doc_id", "score"])

        found = found.unionByName(
            index.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0)).mapInArrow(best, "query_key long, doc_id long, score long")
        )
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= hits)
    return keyed.drop("rank", "doc_id", "score").join(ranked, "query_key").drop("query_key")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    hits = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark").select("item_id", "text"))
    return hits.select("item_id", "rank", "doc_id", "score")
