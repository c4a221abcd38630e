import base64
import hashlib
import os

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retainery.llm.byte_tokens import WORDS, decode, encode, word_starts
from retainery.llm.queries import encoded_documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def whole_text_ids():
    """A plain encoder that sees each text whole."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("whole", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


@settings(max_examples=300, deadline=None)
@given(st.text("ab1'. \n\t 世s", max_size=40), st.integers(0, 30))
def test_words_part_alike_on_both_sides_of_a_start(text, skipped):
    words = WORDS.findall(text)
    for at in set(word_starts(text)) & {skipped + x for x in word_starts(text[skipped:])}:
        assert WORDS.findall(text[:at]) + WORDS.findall(text[at:]) == words


def test_seams_do_not_show(spark, odd_texts):
    texts = [*odd_texts, "it's 12 words, isn't it?  \n\n Yes" * 50, "x" * 90 + " y" * 100, "ab " * 20 + "z" * 60 + " cd" * 30, "世界 " * 99]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", F.lit("other"))
    ids = whole_text_ids()
    for chunk, overlap in ((400, 60), (16384, 1024)):
        rows = decode(encode(docs, chunk=chunk, overlap=overlap).repartition(3)).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        for row in rows:
            text = texts[row.doc_id] or ""
            assert row.token_ids == ids(text)
            assert row.data == text.encode()


def test_missing_ids_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    assert sorted(len(r.token_ids) for r in encode(docs).collect()) == [0, 2, 2]
    assert encode(docs.limit(0)).count() == 0
    lost = spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>")
    assert decode(lost).first().data is None


def test_whole_table(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    ids, rows = whole_text_ids(), encoded_documents(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        tokens = ids(texts[row.doc_id])
        assert row.n_tokens == len(tokens)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, tokens)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
