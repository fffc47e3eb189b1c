"""Chat windows, vector codes and source divergence, against plain Python on small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from txnrisk.llm.chat_windows import format_conversations, new_turns, target_texts
from txnrisk.llm.jobs import codes_of_embeddings, conversations_as_windows, divergence_of_sources
from txnrisk.llm.source_divergence import source_divergence
from txnrisk.llm.vector_codes import encode_vectors, nearest_entries, spread_points

TURNS = "conv_id long, turn long, role string, text string"


def made_up_turns():
    """Chat turns invented for these tests, some of them with control strings."""
    r = random.Random(4)
    marks = ["<|turn|>", "<\\|end|>", "<|text|>", "</s>", "[INST]", "[\\\\/INST]", "<<|", "\\", "|>", "é🙂"]
    rows = [(1, t, ["user", "assistant"][t % 2] if t else "system",
             " ".join(r.choice(marks + ["word", "and", "more"]) for _ in range(r.randrange(12)))) for t in range(700)]
    rows += [(2, 10**9 * t, "assistant", f"far {t}") for t in range(5)]
    rows += [(3, 0, "user", "w " * 3000), (3, 1, "assistant", "x " * 3000), (3, 2, "user", "short"), (3, 3, "assistant", "end")]
    rows += [(4, None, None, None), (4, 1, "<|text|>", ""), (4, 1, "assistant", "same"), (4, 1, "assistant", "same"),
             (None, 0, "assistant", "no conversation")]
    return rows


@pytest.mark.parametrize("context, history", [(4096, 512), (200, 50)])
def test_windows_hold_every_turn_once_and_keep_the_budget(spark, context, history):
    rows = made_up_turns()
    extra = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as kind", "'x' as formatted")
    found = format_conversations(extra, context, history).withColumn("new", new_turns()).withColumn(
        "learnt", target_texts()).orderBy("conv_id", "stretch", "window").collect()
    wanted, read, learnt, last = defaultdict(list), defaultdict(list), defaultdict(list), {}
    for c, t, role, text in sorted(rows, key=lambda x: (str(x[0]), -1 if x[1] is None else x[1], x[2] or "", x[3] or "")):
        wanted[c].append((role or "", text or ""))
    for w in found:
        pieces = w.formatted.split("<|end|>")[:-1]
        assert len(pieces) == w.n_repeated + len(w.new)
        assert w.n_tokens <= context or len(w.new) == 1
        if w.conv_id == 1 and read[1]:  # the system turn first, then the latest turns
            assert pieces[0].startswith("<|turn|>system<|text|>")
            assert pieces[1:w.n_repeated] == last[1][len(last[1]) - w.n_repeated + 1:]
        last[w.conv_id] = pieces
        read[w.conv_id] += [(t.role, t.text) for t in w.new]
        learnt[w.conv_id] += w.learnt
    assert read == wanted
    assert learnt == {c: [text for role, text in turns if role == "assistant"] for c, turns in wanted.items()}
    assert context > 200 or sum(w.n_repeated > 1 for w in found) > 50


def test_conversation_digests(spark):
    import hashlib

    rows = made_up_turns()
    found = {r.conv_id: r for r in conversations_as_windows(spark.createDataFrame(rows, TURNS)).collect()}
    turns = sorted((r for r in rows if r[0] == 1), key=lambda r: r[1])
    learnt = "".join(text for _, _, role, text in turns if role == "assistant")
    whole = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
    assert (found[1].n_turns, found[1].loss_chars) == (700, len(learnt))
    assert found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert conversations_as_windows(spark.createDataFrame([], TURNS)).count() == 0


def plain_codes(x, parts, entries, rounds):
    """Codes and errors by comparing every part with every entry."""
    cut = [x[:, i * x.shape[1] // parts:(i + 1) * x.shape[1] // parts] for i in range(parts)]
    codes, errors = [], 0
    for part in cut:
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            nearest = apart.argmin(axis=1)
            if turn < rounds:
                for e in set(nearest.tolist()):
                    book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + apart.min(axis=1)
    return np.stack(codes, axis=1), errors


def test_vector_codes_equal_comparing_all_entries(spark):
    r = np.random.default_rng(6)
    vectors = {i: (r.normal(size=(9, 24))[i % 9] * (1 + i % 3)).tolist() for i in range(400)}
    vectors |= {i: vectors[i - 1] for i in range(5, 400, 20)} | {7: [3e9] * 24}
    rows = [(i, v, None if i % 5 == 0 else i % 5, "x") for i, v in vectors.items()]
    rows += [(-1, None, 1, "x"), (-2, [float("nan")] * 24, 1, "x"), (-3, [None] * 24, 1, "x"), (900, [1.0], 1, "x"),
             (-4, [float("-inf")] * 24, 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error string")
    found = {v.vec_id: (list(v.codes), v.error) for v in encode_vectors(table)[0].collect()}
    x = np.floor(np.clip(np.array([vectors[i] for i in sorted(vectors)]) * 4096, -2**26, 2**26)).astype(np.int64)
    codes, errors = plain_codes(x, 8, 16, 6)
    assert found == {i: (codes[n].tolist(), errors[n]) for n, i in enumerate(sorted(vectors))}
    none, books = encode_vectors(table.where("vec_id < 0"))
    assert none.count() == 0 and none.columns == ["vec_id", "label", "codes", "error"]


def test_pivots_spare_most_distances():
    r = np.random.default_rng(8)
    entries = r.integers(-4000, 4000, size=(16, 8))
    x = entries[r.integers(0, 16, 5000)] + r.integers(-200, 200, size=(5000, 8))
    pivots = spread_points(entries, 4)
    to_pivots = np.sqrt(((x[:, None] - pivots[None]) ** 2).sum(axis=2)).astype(np.float32)
    choice, error, tried = nearest_entries(x, to_pivots, entries, pivots)
    apart = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (choice == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()
    assert tried < 0.25 * apart.size


def test_embedding_codes_sum_errors_by_label(spark, odd_dir):
    found = codes_of_embeddings(spark, odd_dir).toPandas()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    label = found["vec_id"].map(lambda i: str(labels[i]))
    assert (found["label_error"] == found.groupby(label)["error"].transform("sum")).all()
    assert found["code"].str.fullmatch("(0[0-9a-f]){8}").all() and found["codebooks_sha256"].nunique() == 1


def plain_divergence(rows, least, top):
    """Every source against every other, term by term."""
    documents, counts, out = defaultdict(Counter), defaultdict(Counter), set()
    lower = {c: c + 32 for c in range(65, 91)}
    for text, lang, source in rows:
        words = [w.translate(lower) for w in re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    for lang, known in documents.items():
        terms = [t for t, n in known.items() if n >= least]
        sources = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in terms)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(terms)) for t in terms}

        of, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s, p in of.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in terms), o.encode()) for o, q in of.items() if o != s)
            over = sorted((whole[t] - p[t], t.encode()) for t in terms if sources[s][t] and p[t] > whole[t])[:top]
            out |= {(lang, s, part, item.decode(), -value, rank) for part, found in (("pair", pairs), ("term", over))
                    for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("most_terms", [4_000_000, 40])
def test_source_divergence_equals_term_by_term(spark, most_terms):
    r = random.Random(5)
    words = [f"W{chr(97 + i % 26)}{'é' * (i // 26)}" for i in range(120)]
    rows = [(" ".join(r.choices(words[i % 40:], k=r.randrange(60))), ["en", "de", None][i % 3], f"s{i % 4}") for i in range(400)]
    rows += [(None, "en", None), ("12 - 34", "en", "numbers"), ("lone text", "fr", "one"), ("lone text", "fr", "two"),
             ("Word " * 200_000, "en", "s1"), *[("one copy of words", "de", "copies")] * 300]
    docs = spark.createDataFrame([(*x, "x", 1) for x in rows],
                                 "text string, lang string, source string, term string, n long")
    found = source_divergence(docs, 30, 10, block=16, most_terms=most_terms).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergence(rows, 30, 10)


def test_source_divergence_of_all_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    assert {tuple(r) for r in divergence_of_sources(spark, small_dir).collect()} == plain_divergence(rows, 30, 50)
    assert source_divergence(docs.limit(0)).count() == 0
