"""Tokens, secrets, personal data, toxicity, languages and fingerprints on small made-up rows.

All credentials, addresses and insults here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from txnrisk.llm import language, private_data, secret_scan, toxicity
from txnrisk.llm.fingerprints import FUNCTIONS, fingerprint_documents, fingerprints, with_last_quarter_replaced
from txnrisk.llm.language import fit_languages, identify_languages
from txnrisk.llm.shingles import MinHasher
from txnrisk.llm.tokenizer import BytePairTokenizer, decode_documents, encode_documents
from txnrisk.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts(pieces, n, seed, longest=20):
    r = random.Random(seed)
    return ["".join(r.choice(pieces) for _ in range(r.randint(0, longest))) for _ in range(n)]


def test_tokens_equal_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    library, own = Tokenizer.from_file(vocabulary), BytePairTokenizer(vocabulary)
    pieces = ["a", "aaa", " the", "'s", "'ll", " ", "  ", "\n", "\x1c", "\x85", "é", "中", "½", "٣", "😀", ".", "<|endoftext|>"]
    texts = random_texts(pieces, 500, 1)
    ids = [x.tolist() for x in own.encode_batch(texts)]
    assert ids == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [own.decode(np.array(x, "<u4")) for x in ids] == texts


def test_round_trip_of_odd_rows(spark, vocabulary):
    rows = [(1, None, "x"), (2, "", "x"), (None, "word " * 50_000, None), (2, "", "x")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("lang", "token_ids")
    back = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert sorted(r.decoded for r in back) == sorted(t or "" for _, t, _ in rows)
    assert decode_documents(encode_documents(docs.limit(0), vocabulary), vocabulary).count() == 0


def plain_spans(patterns, accepts, text):
    return [(m.start(), m.end(), kind) for kind, p in patterns.items() for m in re.finditer(p, text) if accepts(kind, m)]


def test_secrets_equal_plain_patterns():
    patterns = {"assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}

    def accepts(kind, m):
        return len(m[2]) >= 12 if kind == "assign" else len(m[0]) >= {"access": 18, "hex": 16}[kind]

    pieces = ["password", "Token", "api_KEY", '="', " : ", "é", "AKIA", "A1B2C3D4", "deadbeef00112233", " ", "_", "secret"]
    for text in random_texts(pieces, 2000, 2):
        wanted = sorted(plain_spans(patterns, accepts, text), key=lambda s: (s[0], secret_scan.KINDS.index(s[2])))
        assert secret_scan.find_in_text(text) == wanted


def test_access_token_needs_a_right_checksum(spark):
    import zlib

    body, crc, digits = b"a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5", 0, ""
    crc = zlib.crc32(body)
    for _ in range(6):
        crc, d = divmod(crc, 62)
        digits = chr(secret_scan.BASE62[d]) + digits
    good = f"é ghp_{body.decode()}{digits}"
    assert secret_scan.find_in_text(good) == [(2, 42, "checked_token")]
    assert secret_scan.find_in_text(good[:-1] + ("x" if good[-1] != "x" else "y")) == []
    docs = spark.createDataFrame([(1, good + "!", "en"), (2, None, None)], DOCS)
    assert [r.text for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == ["é [SECRET]!", None]


def test_private_data_equals_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def accepts(kind, m):
        digits = re.sub("[^0-9]", "", m[0])
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p or 0) <= 255 for p in re.split("[^0-9]+", m[0])) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]

    pieces = ["1", "23", "4111 1111 1111 1111", ".", "@", "a", "😀", " ", "-", "+", "(", "+1 (555) 555-0100", "x.y@z.com",
              "10.0.0.1", "256", "\n"]
    texts = random_texts(pieces, 1500, 3) + ["1" * 100_000, "a" * 100_000, None]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.private]
             for r in private_data.find_private_data(docs, None).collect()}
    assert found == {i: plain_spans(patterns, accepts, t or "") for i, t in enumerate(texts)}


def test_judge_finds_personal_data_in_looser_forms(spark):
    r = random.Random(8)

    def digits(n):
        return "".join(r.choice("0123456789") for _ in range(n))

    rows = []
    for _ in range(150):
        rows += [f"so +1 ({digits(3)}) {digits(3)}-{digits(4)} und", f"so {digits(3)}.{digits(2)}.10.7 a", f"by a{digits(2)}@b.example.org so",
                 f"phone {digits(3)}-{digits(3)}-{digits(4)}", f"key a{digits(9)}b", f"order {digits(8)}", "so 4111111111111111 a"]
    judge = private_data.fit_span_judge(spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], DOCS))
    wanted = {"see (555) 555-0123 now": ["555) 555-0123"], "see jo.doe (at) host (dot) org now": ["jo.doe (at) host (dot) org"],
              "see 4111111111111111 5500005555555559 now": ["4111111111111111", "5500005555555559"],
              "see 4111 1111 1111 1111 5500 0055 5555 5559 now": ["4111 1111 1111 1111", "5500 0055 5555 5559"],
              "see 4111111111111112 now": [], "on 2024-01-31 we": [], "see a12345678b now": [], "meet @ noon. Then go": []}
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(wanted)], DOCS)
    found = {x.text: [x.text[s.start:s.end] for s in x.private] for x in private_data.find_private_data(docs, judge).collect()}
    assert found == wanted


def test_evidence_belongs_to_its_own_expression():
    grams = np.unique(np.random.default_rng(1).integers(0, 2**40, 400_000))
    known, unseen = grams[::2], grams[1::2]
    table = toxicity._lookup_table(known, np.arange(1, len(known) + 1, dtype=np.float32))
    assert (toxicity._look_up(table, known) == np.arange(1, len(known) + 1)).all()
    assert not toxicity._look_up(table, unseen).any()


@pytest.mark.parametrize("table_grams", [toxicity.TABLE_GRAMS, 500])
def test_toxic_texts_score_higher_on_held_out_rows(spark, monkeypatch, table_grams):
    monkeypatch.setattr(toxicity, "TABLE_GRAMS", table_grams)
    r = random.Random(4)
    words = ["".join(r.choice("abcdeinorst") for _ in range(r.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for i in range(1200):
        text = [r.choice(words) for _ in range(40)]
        if i % 5 == 0:
            for _ in range(3):
                text[r.randrange(40)] = r.choice(["zukwump", "vuzzgrub"])
        rows.append((i, " ".join(text), "en"))
        if i < 900:
            labels.append((i, int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None, None), (5001, "", None)], DOCS)
    model = fit_toxicity(docs, spark.createDataFrame([*labels, (7, None)], "doc_id long, toxic int"))
    scores = {x.doc_id: x.toxicity for x in score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.5) == (i % 5 == 0) for i in range(900, 1200)]
    assert np.mean(right) > 0.97 and scores[5000] == scores[5001] < 0.5
    nothing = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert max(x.toxicity for x in score_toxicity(docs, nothing).collect()) < 0.5


def test_languages_on_held_out_rows(spark):
    r = random.Random(5)
    syllables = {"aa": ["ka", "lu", "mi", "to"], "bb": ["sch", "ung", "ei", "ver"]}
    rows = [(i, " ".join("".join(r.choices(syllables[k], k=3)) for _ in range(30)), k)
            for i in range(300) for k in [("aa", "bb")[i % 2]]]
    model = fit_languages(spark.createDataFrame(rows[:200], DOCS))
    odd = [(900, None, None), (901, "12 !?", "aa"), (902, "", None)]
    found = {x.doc_id: (x.lang_pred, x.score) for x in identify_languages(
        spark.createDataFrame(rows[200:] + odd, DOCS), model).collect()}
    assert np.mean([found[i][0] == k for i, _, k in rows[200:]]) > 0.95
    assert [found[i] for i, _, _ in odd] == [("und", 0.0)] * 3


def test_copies_take_one_place_in_the_language_sample(spark):
    rows = [("aa", i, f"text {i}") for i in range(300)] + [("aa", 5, "text 5")] * 1500
    sample = language._sample(spark.createDataFrame(rows, "lang string, key long, text string")).collect()
    assert [x.text for x in sample] == [f"text {i}" for i in range(300)]


def test_fingerprints_follow_the_next_document(spark):
    r = random.Random(6)
    texts = [" ".join(str(r.randrange(1000)) for _ in range(80)) for _ in range(50)]
    texts[7], texts[20], texts[30], texts[31] = None, "", texts[29], "é"
    texts[45] = texts[11] + " more"
    ids = [i * i + 3 for i in range(50)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in zip(ids, texts)][::-1], DOCS)
    found = {x.doc_id: x for x in fingerprint_documents(docs).collect()}
    import hashlib

    plain = [t or "" for t in texts]
    for i, text, other in zip(ids, plain, plain[1:] + plain[:1]):
        edited = with_last_quarter_replaced(text, other)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(text)
    assert found[ids[29]].near_next == 1 and found[ids[29]].fingerprint == found[ids[30]].fingerprint
    alike = {ids[30]: ids[29], ids[45]: ids[11]}
    assert {i: x.class_id for i, x in found.items()} == {i: alike.get(i, i) for i in ids}
    assert found[ids[0]].near_edited > 0.3 > found[ids[0]].near_next
    assert fingerprint_documents(docs.limit(0)).count() == 0 and fingerprint_documents(docs.limit(1)).count() == 1


def test_different_short_texts_have_different_fingerprints():
    found = fingerprints(pa.array([f"short text {i}" for i in range(3000)]), MinHasher(FUNCTIONS))
    assert len(np.unique(found, axis=0)) == 3000
    assert (found[:-1] == found[1:]).mean() < 0.01
