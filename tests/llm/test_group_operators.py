"""Near-duplicates, shards, mixtures and the whole pipeline, against brute force on small rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from txnrisk.llm.mixture import mix_sources
from txnrisk.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from txnrisk.llm.shards import hilbert_index, shard_documents
from txnrisk.llm.vector_duplicates import near_duplicate_vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def classes(nodes, linked):
    """Smallest reachable node of each node, by trying all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_near_duplicate_documents_equal_all_pairs(spark):
    r = random.Random(1)
    base = [[f"w{r.randrange(5000)}" for _ in range(60)] for _ in range(6)]
    texts = {}
    for i in range(70):
        words = list(r.choice(base))
        for _ in range(r.choice([0, 0, 1, 1, 2, 4])):
            words[r.randrange(60)] = f"x{r.randrange(5000)}"
        texts[i] = " ".join(words)
    texts |= {70: None, 71: "", 72: " \t", 73: "One two", 74: "one  TWO", 75: "one two three", 76: texts[3].upper()}
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], DOCS)

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    wanted = classes(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    found = {x.doc_id: x for x in near_duplicate_classes(docs).collect()}
    assert {i: x.component_id for i, x in found.items()} == wanted
    assert {i: x.n_shingles for i, x in found.items()} == {i: len(s) for i, s in sets.items()}
    kept = {x.doc_id for x in drop_near_duplicates(docs).collect()}
    assert kept == {i for i, root in wanted.items() if i == root}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_few_lone_pairs_of_short_texts_are_missed(spark):
    r = random.Random(9)
    rows = []
    for i in range(0, 800, 2):  # 3 of 4 shingles in common, which is just enough
        text = " ".join(f"y{r.randrange(10**6)}" for _ in range(7))
        rows += [(i, text, "en", "s", 0), (i + 1, text + " more", "en", "s", 0)]
    missed = near_duplicate_classes(spark.createDataFrame(rows, DOCS)).where("component_id != doc_id - doc_id % 2").count()
    assert missed <= 5  # at the threshold one pair in 400 is missed on average


def test_near_duplicate_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(2)
    centres = r.normal(size=(5, 8))
    rows = [(i, (centres[i % 5] + r.normal(scale=0.25, size=8)).tolist(), i % 2) for i in range(120)]
    rows += [(200, rows[0][1], 0), (201, [0.0] * 8, 0), (202, None, 0), (203, [float("nan")] * 8, 1),
             (204, rows[1][1], None), (205, [1.0, None], 1)]
    found = {x.vec_id: x for x in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    usable = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows[:121]}

    def linked(a, b):
        return a in usable and b in usable and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93

    ids = [i for i, _, _ in rows]
    assert {i: x.component_id for i, x in found.items()} == classes(ids, linked)
    assert {i: x.n_links for i, x in found.items()} == {i: sum(i != j and linked(i, j) for j in ids) for i in ids}


def test_hilbert_curve_steps_to_neighbouring_cells():
    cells = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    index = hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_have_even_counts_and_gapless_slots(spark):
    rows = [(i, None if i % 50 == 0 else f"text {i % 90}", [None, "en", "de"][i % 3], f"s{i % 7}", 1) for i in range(1003)]
    found = shard_documents(spark.createDataFrame(rows, DOCS), 40).toPandas()
    slots = found.groupby("shard")["slot"].apply(sorted)
    assert len(slots) == 40 and {len(s) for s in slots} <= {25, 26} and all(s == list(range(len(s))) for s in slots)
    assert shard_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "x" * 10, "en", "big" if i % 10 else "small", 10) for i in range(20_000)] + [(-1, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    counts = {r.source: r["count"] for r in mix_sources(docs, {"big": 1.0, "small": 1.0}).groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts["small"] - 10_000) < 1000
    copies = mix_sources(docs, {"small": 1.0}).where("doc_id = 0").select("copy").collect()
    assert sorted(r[0] for r in copies) == list(range(len(copies)))
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents_and_masks_secrets(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    start = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, small_dir)
        assert docs.columns[:len(start)] == start, name
        if name == "secrets":
            assert docs.count() == before.count()
            assert docs.where(F.col("text").rlike("AKIA[A-Z0-9]{14}")).isEmpty()
    assert docs.where("n_tokens != octet_length(token_ids) / 4 or text is null").isEmpty() and not docs.isEmpty()
