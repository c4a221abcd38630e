import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from retainery.llm.packing import best_fit_plan, pack, token_pieces
from retainery.llm.queries import packed_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_places(rows, capacity=2048):
    """Every sequence is filled from 0 without gaps, and no more than the capacity."""
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def brute_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [k for k, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=lambda k: rooms[k])] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_pieces_hold_all_token_ids(table, odd_texts, tokenizer):
    odd_texts = [*odd_texts, "<|endoftext|> tail", "one  <|endoftext|><|endoftext|>\n two <|endoftext"]
    pieces = token_pieces(table(odd_texts)).collect()
    for doc_id, text in enumerate(odd_texts):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(p.token_ids for p in own) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert all(p.length == 2048 for p in own[1:])
        assert len(own) == -(-len(ids) // 2048)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_plan_equals_best_fit_decreasing(capacity):
    rng = np.random.default_rng(capacity)
    for _ in range(20):
        lengths = rng.integers(1, capacity + 1, rng.integers(0, 300)).tolist()
        counts = {x: lengths.count(x) for x in set(lengths)}
        rooms = {}
        for length in counts:
            plan = best_fit_plan(counts, capacity)
            own = plan[plan[:, 0] == length]
            own = own[np.argsort(own[:, 1])]
            for rank in range(counts[length]):
                _, first, sequence, each, _ = own[np.searchsorted(own[:, 1], rank, "right") - 1]
                at = sequence + (rank - first) // each
                rooms[at] = rooms.get(at, capacity) - length
        assert sorted(rooms.values()) == brute_best_fit(lengths, capacity)


def test_pack_places_every_piece_once(spark, table, odd_texts):
    rows = pack(token_pieces(table(odd_texts))).collect()
    check_places(rows)
    assert len(rows) == token_pieces(table(odd_texts)).count()
    assert pack(token_pieces(table([]))).count() == 0
    with pytest.raises(Exception, match="piece lengths"):
        pack(spark.sql("SELECT 3000L AS length")).count()


def test_whole_table(spark, sf001, tokenizer):
    rows = packed_sequences(spark, sf001).collect()
    used = check_places(rows)
    assert used <= 1.01 * sum(r.length for r in rows) / 2048 + 1
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(200).collect())
    for row in rows:
        if row.doc_id in texts:
            ids = [*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
            part = np.array(ids[row.start:row.start + row.length], "<u4").tobytes()
            assert row.ids_crc32 == zlib.crc32(part)
