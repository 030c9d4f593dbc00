import random
import re

from tests.llm.texts import documents, odd_texts, prose

from peakwatch.llm.near_duplicates import near_duplicate_groups

LOWER = {65 + i: 97 + i for i in range(26)}


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def edited(text: str, edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(spark):
    base, passage = prose(50, 200, 5000), prose(51, 60, 5000)
    texts = odd_texts() + [base] * 5 + [edited(base, n % 9, n) for n in range(60)]
    drifting = base
    for n in range(12):  # each copy is close to the one before, not to the first
        drifting = edited(drifting, 4, 1000 + n)
        texts.append(drifting)
    texts += [prose(n + 100, 100, 5000) + " " + passage for n in range(20)] + ["a b c d", "A B c d", "a b c d e"]
    random.Random(0).shuffle(texts)
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force(texts)
    assert len(rows) == len(texts)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
