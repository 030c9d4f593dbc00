import os
import zlib
from collections import defaultdict

from tests.llm.texts import documents, odd_texts, prose
from tokenizers import Tokenizer

from peakwatch.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_token_once(spark):
    texts = odd_texts() + ["<|endoftext|> isn't A.B, don't,stop. X.", prose(3, 700), *[prose(i, 90) for i in range(200)]]
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = packing.pack(documents(spark, texts).repartition(5), VOCABULARY, tasks_per_merge=2, open_sequences=4).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.length == len(r.ids)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(r.ids for r in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY
    assert sum(r.length for r in rows) > 0.9 * packing.CAPACITY * len(sequences)


def test_empty_table(spark):
    assert packing.pack(documents(spark, []), VOCABULARY, keep_ids=False).count() == 0
