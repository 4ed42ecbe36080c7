"""The pipeline from documents to sequences on a small made-up corpus, and operators on clashing columns."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from closepass.llm import bpe, packing, sharding, substring_dedup, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8))) for _ in range(words))


def test_whole_pipeline(spark, tmp_path):
    """Made-up texts: 'grawlix' stands for a toxic word; there are copies, a near copy and a shared passage of 55 words."""
    rng = random.Random(8)
    texts = {i: prose(rng, 150) for i in range(300)}
    for i in range(0, 60):
        texts[i] += " grawlix" * 3
    passage = prose(rng, 55)
    for i in (100, 101, 102):
        texts[i] = f"{prose(rng, 80)} {passage} {prose(rng, 80)}"
    texts[300], texts[301] = texts[110], texts[111].replace(" ", " x ", 1)
    texts |= {302: None, 303: "", 304: "short"}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i < 60)) for i in range(240)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    tokens = defaultdict(list)
    for row in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect():
        tokens[row.doc_id] += np.frombuffer(row.ids, np.uint32).tolist()
    decode = Tokenizer.from_file(bpe.vocabulary_path()).decode
    got = {i: decode(ids[:-1], skip_special_tokens=False) for i, ids in tokens.items()}
    assert not [i for i in got if i < 60]
    assert len({110, 300} & set(got)) == len({111, 301} & set(got)) == 1
    assert all(passage[5:-5] not in got[i] and len(got[i]) < len(texts[i]) - len(passage) + 20 for i in (100, 101, 102))
    clean = [i for i in range(60, 300) if i not in (100, 101, 102, 110, 111)]
    assert all(got[i] == texts[i] for i in clean) and got[304] == "short"


def test_clashing_columns_and_odd_vectors(spark):
    twice = "a passage that occurs in two documents " * 3
    rows = [(i, f"{i}{twice}{i}", "en", "s", 1, "kept", 5, 6, 7) for i in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA + ", key string, spans int, sequence_id int, offset int")
    got = substring_dedup.drop_repeats(docs, 100).orderBy("doc_id").collect()
    assert [(r.text, r.key, r.spans) for r in got] == [("00", "kept", 5), ("11", "kept", 5)]
    packed = packing.pack(docs.withColumn("length", docs.n_chars)).collect()
    assert sorted(r.offset for r in packed) == [0, 1] and len({r.sequence_id for r in packed}) == 1
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0, 1.0]), (2, []), (3, None)], "vec_id long, embedding array<float>")
    near = vector_search.top_vectors(vectors.filter("vec_id = 0"), vectors).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in near] == [(1, 2 * 1024**2), (2, 0)]


def fewest_bins(sizes, capacity, bins=()):
    """The fewest bins by trying every place for every size."""
    if not sizes:
        return len(bins)
    best = len(bins) + len(sizes)
    for i in range(len(bins) + 1):
        room = [*bins, capacity] if i == len(bins) else list(bins)
        if room[i] >= sizes[0]:
            room[i] -= sizes[0]
            best = min(best, fewest_bins(sizes[1:], capacity, tuple(sorted(room))))
    return best


@pytest.mark.parametrize("seed", range(3))
def test_packing_needs_no_more_sequences_than_brute_force(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 60) for _ in range(8)]
    packed = packing.pack(spark.createDataFrame([(s,) for s in sizes], "length int"), 100).toPandas()
    assert packed.sequence_id.nunique() == fewest_bins(sorted(sizes, reverse=True), 100)


def test_shards_cut_at_equal_targets(spark, tmp_path):
    """A document lies in the shard that holds its first byte, with all documents in one line."""
    rng = random.Random(1)
    rows = [(i, None if i % 9 == 0 else "é" * rng.randint(0, 50), "en", "s", 1) for i in range(200)]
    got = sharding.balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(3), 4).toPandas()
    sizes = {i: len((t or "").encode()) + 1 for i, t, *_ in rows}
    assert dict(zip(got.doc_id, got["size"])) == sizes
    line = got.sort_values(["shard", "slot"])
    begins = line["size"].cumsum() - line["size"]
    assert (abs(begins * 4 / sum(sizes.values()) - line.shard - 0.5) <= 0.5 + 4 * 101 / sum(sizes.values())).all()
