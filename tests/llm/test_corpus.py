"""Corpus operators against brute force, SQL, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from closepass.llm import bpe, exact_dedup, line_dedup, near_dedup, packing, quality, sharding, substring_dedup, toxicity, vector_search
from closepass.llm.texts import blocks, flat_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the quick brown fox jumps over lazy dogs while seven wizards brew potions near old stone bridges".split()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, empties, copies, near copies, shared lines and one long text."""
    rng = random.Random(5)
    prose = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(rng.randint(60, 120))) for _ in range(40)]
    near = [p.replace(p.split()[30], "changed", 1) for p in prose[:5]]
    return [None, "", " \n", "one", *prose, *near, *prose[:6], prose[0], "a\nb\nc\nd", "x\na\nb\nc\ny", "long word " * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sql(tables_dir, query):
    con = duckdb.connect()
    for name in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return sorted(con.execute(query).fetchall())


def test_ids_equal_the_tokenizers_library():
    rng = random.Random(1)
    parts = ["a", "'", "s", "re", " ", "  ", "\n", "é", "1", "½", "\x1c", "\x85", "!", "<|endoftext|>", "漢字", "'ve", "​", "́"]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(3000)] + ["ab" * 900, "a" * 3000, ""]
    codec, want = bpe.load(bpe.vocabulary_path()), Tokenizer.from_file(bpe.vocabulary_path()).encode_batch(odd, add_special_tokens=False)
    data, offsets = flat_texts(pa.array(odd, pa.string()))
    for a, b in blocks(offsets, 4096):
        ids, counts = codec.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [w.ids for w in want[a:b]]
        assert codec.decode(ids, counts) == odd[a:b]


def test_exact_copies_equal_sql(spark, odd):
    got = sorted(map(tuple, exact_dedup.exact_copies(spark, odd).collect()))
    assert got == sql(odd, exact_dedup.EXACT_COPIES_SQL)


def test_exact_copies_keep_one_row_of_each_text(docs, texts):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts})


def test_nearest_vectors_equal_sql(spark, odd):
    got = sorted(map(tuple, vector_search.nearest_vectors(spark, odd).collect()))
    assert got == sql(odd, vector_search.NEAREST_VECTORS_SQL)


@pytest.mark.parametrize("size", [3, 1000, 2**28])
def test_nearest_vectors_in_many_blocks_equal_brute_force(spark, monkeypatch, size):
    """Made-up vectors with many ties, or with scores beyond exact floats; queries and candidates come in several blocks."""
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    monkeypatch.setattr(vector_search, "SCALE", 1)
    rng = np.random.default_rng(size)
    vectors = rng.integers(-size, size, (400, 40)) // (1 + np.arange(40))
    rows = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_search.top_vectors(rows.filter("vec_id % 10 = 0"), rows.repartition(5), 7)
    want = []
    for q in range(0, 400, 10):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q].tolist(), v)), i) for i, v in enumerate(vectors.tolist()) if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:7], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_shards_are_even_and_gapless(spark, odd):
    rows = sharding.balanced_shards(spark.read.parquet(f"{odd}/documents.parquet"), 4).toPandas()
    each = rows.groupby("shard")
    assert (each.slot.max() + 1 == each.size()).all() and (each.slot.nunique() == each.size()).all()
    assert (abs(each["size"].sum() - rows["size"].sum() / 4) <= rows["size"].max()).all()


def test_repeated_passages_equal_brute_force(docs, texts):
    length, flat = 60, [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in flat for i in range(len(t) - length + 1))
    want = []
    for i, t in enumerate(flat):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want.append((i, len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.cut_repeats(docs, length).select("doc_id", "cut.*").collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in got) == want


def test_later_line_runs_go(docs, texts):
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    first = texts.index("a\nb\nc\nd")
    assert rows[first].text == "a\nb\nc\nd" and rows[first + 1].text == "x\ny" and rows[0].text is None


def test_later_copies_of_one_or_two_long_lines_go(spark):
    """Made-up lines: a run counts by its bytes if it has few lines, and all of its lines go."""
    long, half, other = "long line " * 20, "half a run " * 10, "another half " * 8
    texts = [f"a\n{long}\nb", long, f"{half}\n{other}", f"c\n{half}\n{other}\nd", f"{half}\nshort", f"{long}\nb\ne", "b"]
    rows = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA))
    got = [r.text for r in rows.orderBy("doc_id").collect()]
    assert got == [texts[0], "", texts[2], "c\nd", texts[4], "e", "b"]


@pytest.mark.parametrize("seed", range(3))
def test_repeated_lines_equal_brute_force(spark, seed):
    """Made-up texts of few different lines, so runs repeat everywhere and overlap themselves."""
    rng = random.Random(seed)
    texts = [[rng.choice(["a", "b", "c", "long " * 9, "x" * 70]) for _ in range(rng.randint(1, 9))] for _ in range(12)]
    texts += [["x", *"aaaaaa", "y"], [str(i) for i in range(9)], [*"123", "new", *"123"]]
    places = {}
    for i, lines in enumerate(texts):
        for n in (1, 2, 3):
            for at in range(len(lines) - n + 1):
                run = tuple(lines[at : at + n])
                if n == 3 or sum(map(len, run)) >= 100:
                    places.setdefault(run, []).append((i, at))
    gone = set()
    for run, found in places.items():
        kept = {(found[0][0], found[0][1] + k) for k in range(len(run))}
        gone |= {(i, at + k) for i, at in found[1:] for k in range(len(run))} - kept
    want = ["\n".join(line for k, line in enumerate(lines) if (i, k) not in gone) for i, lines in enumerate(texts)]
    rows = spark.createDataFrame([(i, "\n".join(t), "en", "s", 1) for i, t in enumerate(texts)], SCHEMA)
    assert [r.text for r in line_dedup.drop_repeated_lines(rows, run_bytes=100).orderBy("doc_id").collect()] == want


def test_a_run_that_overlaps_itself_keeps_its_earliest_copy(spark):
    rows = spark.createDataFrame([(0, "x\na\na\na\na\na\na\ny", "en", "s", 1)], SCHEMA)
    assert line_dedup.drop_repeated_lines(rows).first().text == "x\na\na\na\ny"


def test_near_copies_share_a_group(docs, texts):
    rows = {r.doc_id: r for r in near_dedup.group_near_duplicates(docs).collect()}
    assert len(rows) == len(texts)
    for i in range(5):  # an original, its near copy and its exact copy
        assert rows[4 + i].group_id == rows[44 + i].group_id == rows[49 + i].group_id == 4 + i
    assert len({rows[4 + i].group_id for i in range(40)}) == 40


def test_groups_of_edited_copies_equal_brute_force(spark):
    """Made-up families of texts with up to six changed words, so many members are not similar to the middle one."""
    rng = random.Random(11)
    texts = []
    for _ in range(3):
        origin = [rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(130)]
        for _ in range(90):
            copy = list(origin)
            for at in rng.sample(range(130), rng.randint(1, 6)):
                copy[at] = rng.choice(WORDS) + rng.choice("xyz")
            texts.append(copy)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= near_dedup.SIMILARITY * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = spark.createDataFrame([(i, " ".join(t), None, "s", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.group_id for r in near_dedup.group_near_duplicates(rows).collect()}
    assert len(set(group)) > 3 and [got[i] for i in range(len(texts))] == group


def test_pieces_fill_sequences_without_gaps(docs):
    rows = packing.pack_documents(docs).toPandas().sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= packing.SEQUENCE_TOKENS
    assert (rows.ids.str.len() == 4 * rows.length).all()


@pytest.mark.parametrize(
    ("job", "label", "guess"), [(toxicity.toxic_documents, "toxic", "predicted"), (quality.good_documents, "quality", "kept")]
)
def test_held_out_accuracy(spark, job, label, guess):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = job(spark, tables).toPandas().merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    tested = rows[rows.held_out]
    assert (tested[guess].astype(int) == tested[label]).mean() > 0.97


def test_words_too_rare_for_the_sample_are_learnt(spark, monkeypatch):
    """Made-up texts and labels: 'zzyzx' stands for a toxic word in one of 50 toxic texts, 'grawlix' for a common one."""
    monkeypatch.setattr(toxicity, "SAMPLE_PER_CLASS", 100)
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        toxic = int(i % 4 == 0)
        bad = ["zzyzx" if i % 200 == 0 else "grawlix"] * toxic
        rows.append((i, " ".join([*rng.choices(WORDS, k=20), *bad]), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    plain = " ".join(WORDS)
    scores = model.score(pa.array([plain, plain + " zzyzx", plain + " grawlix"]))
    assert scores[0] < toxicity.THRESHOLD <= min(scores[1:])


def test_empty_tables_give_no_rows(empty):
    assert bpe.encode_documents(empty).count() == 0
    assert exact_dedup.mark_copies(empty).count() == 0
    assert sharding.balanced_shards(empty).count() == 0
    assert substring_dedup.cut_repeats(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert near_dedup.group_near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    vectors = empty.sparkSession.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_vectors(vectors, vectors).count() == 0
