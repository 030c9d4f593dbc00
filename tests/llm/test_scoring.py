import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from tests.llm.texts import documents, odd_texts

from peakwatch.llm import grams, scoring

LOWER = {65 + i: 97 + i for i in range(26)}


def made_up_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ter", "an", "ing", "o", "sal"]) for _ in range(rng.randrange(1, 5)))
                    for _ in range(120))


def test_counts_and_base_score_equal_brute_force(spark):
    texts = odd_texts() + [made_up_text(n) for n in range(60)] + ["many " * 70_000]
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    count = Counter(w for own, h in zip(words, held, strict=True) if not h for w in own)
    total = sum(count.values())
    rows = scoring.score_texts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held[r.doc_id], len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
        assert r.score < 0


def test_scores_do_not_depend_on_the_split_of_the_table(spark):
    docs = documents(spark, odd_texts() + [made_up_text(n) for n in range(60)])
    one, many = (scoring.score_texts(docs.repartition(n)).select("doc_id", "score", "base_score").collect() for n in (1, 13))
    assert {r.doc_id: pytest.approx((r.score, r.base_score)) for r in one} == {r.doc_id: (r.score, r.base_score) for r in many}


def sentences(seed: int, n: int = 40) -> str:
    """Made-up prose in which each kind of word follows another kind."""
    rng = random.Random(seed)
    kinds = (["the", "a", "every"], ["small", "green", "tired"], ["farmer", "river", "teacher"], ["sees", "follows", "paints"])
    return " ".join(rng.choice(kinds[i % 4]) for i in range(4 * n))


def test_prose_is_likelier_than_the_same_words_shuffled(spark):
    texts = [sentences(n) for n in range(300)]
    held = [i for i in range(300) if zlib.crc32(str(i).encode()) % 7 == 2]
    shuffled = list(texts)
    for i in held:
        words = texts[i].split()
        random.Random(i).shuffle(words)
        shuffled[i] = " ".join(words)
    prose, salad = ({r.doc_id: r for r in scoring.score_texts(documents(spark, t)).collect()} for t in (texts, shuffled))
    assert held and all(prose[i].bits_per_byte < 0.8 * salad[i].bits_per_byte for i in held)
    assert all(prose[i].base_score == pytest.approx(salad[i].base_score) for i in held)
    for r in prose.values():
        assert r.score == pytest.approx(-r.bits_per_byte * (len(texts[r.doc_id]) + 1) * math.log10(2))


@pytest.fixture(scope="module")
def model():
    learned = scoring.TextModel()
    learned.learn(made_up_text(n).encode() for n in range(300))
    return learned


def test_all_bytes_that_may_follow_share_a_probability_of_one(model):
    for before in (b"", b"ter", b"anter ing o"):
        follow = [model.bits(np.frombuffer(before + bytes([b]), np.uint8))[-1] for b in range(256)]
        assert np.sum(2.0 ** -np.array(follow)) == pytest.approx(1, rel=1e-3)


def test_texts_cost_the_same_alone_together_and_in_parts(model, monkeypatch):
    texts = [b"", made_up_text(900).encode(), b"x" * 3_000, b"\x00 \x00" + bytes(1_000), " ".join(map(made_up_text, range(20))).encode()]
    alone = [model.score([t])[0] for t in texts]
    assert model.score(texts) == pytest.approx(alone, rel=1e-3)
    # A text whose letters are shuffled costs more, and one twice as long about twice as much.
    letters = list(texts[1])
    random.Random(1).shuffle(letters)
    assert model.score([bytes(letters)])[0] > 1.5 * alone[1]
    assert model.score([texts[1] + b" " + texts[1]])[0] == pytest.approx(2 * alone[1], rel=0.05)
    monkeypatch.setattr(scoring, "SCORED_BYTES", 1_000)
    assert model.score(texts) == pytest.approx(alone, rel=1e-3)


def test_empty_table(spark):
    assert scoring.score_texts(documents(spark, [])).count() == 0


def test_model_learns_from_the_last_training_document_too(spark):
    texts = [made_up_text(n) * 12 for n in range(900)]
    training, held = ([i for i in range(900) if (zlib.crc32(str(i).encode()) % 7 == 2) == h] for h in (False, True))
    # Made-up words that no other text holds.
    texts[held[0]] = " ".join(f"qx{n}zv{n * n}jk" for n in range(60))
    costs = []
    for last in (texts[training[-1]], texts[held[0]]):
        texts[training[-1]] = last
        scores = scoring.score_texts(documents(spark, texts)).where(f"doc_id = {held[0]}")
        costs.append(scores.first().bits_per_byte)
    assert costs[1] < 0.7 * costs[0]


def test_counting_a_bucket_takes_little_more_memory_than_its_words():
    words, rng = 2_000_000, np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 19, words).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    owners = np.sort(rng.integers(0, 9_000, words))
    dealt = pd.DataFrame(grams.messages(np.zeros(words, np.int64), hashes, owners, np.ones(words, np.int64)),
                         columns=["bucket", "grams", "owners", "extra"])
    tracemalloc.start()
    sums = scoring.bucket_sums(dealt)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45 * words
    training = np.array([zlib.crc32(str(i).encode()) % 7 != 2 for i in range(9_000)])
    count = Counter(hashes[training[owners]].tolist())
    assert sums["tokens"].tolist() == np.bincount(owners).tolist()
    assert sums["types"].sum() == len(count)
    assert sums["known"].sum() == sum(h in count for h in hashes.tolist())
    assert sums["log_counts"].sum() == pytest.approx(sum(math.log10(count[h] + 1) for h in hashes.tolist()))
