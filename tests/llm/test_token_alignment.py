import hashlib
import os
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retainery.llm.queries import aligned_tokenizers
from retainery.llm.token_alignment import align_tokens, count_links


def byte_values():
    """The byte that each character of a byte-level vocabulary file stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(c): b for c, b in [*zip(shown, shown, strict=True), *((256 + k, b) for k, b in enumerate(hidden))]}


def tokenized(texts):
    """Every text's tokens as (id, bytes), by both tokenizers; none for texts that one of them changes."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = byte_values()
    for text in texts:
        pair = [], []
        if text:
            pair = ([(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + text, add_special_tokens=False).ids],
                    [(k, bytes([k - 3]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text)])
            if any(b"".join(token for _, token in side) != (" " + text).encode() for side in pair):
                pair = [], []
        yield pair


def brute(texts):
    """Groups and links of each text, byte by byte, then the links' counts over all texts."""
    found = []
    for a, b in tokenized(texts):
        owners = [[n for n, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(*owners, strict=True))]
        groups, i, j = [], 0, 0
        for x, y, next_x, next_y in zip(*owners, [*owners[0], -1][1:], [*owners[1], -1][1:], strict=True):
            if x != next_x and y != next_y:
                groups.append("|".join(",".join(str(k) for k, _ in side) for side in (a[i:x + 1], b[j:y + 1])))
                i, j = x + 1, y + 1
        found.append((len(a), len(b), ";".join(groups), len(groups), links))
    counts = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    for n_a, n_b, text, n_groups, links in found:
        yield (n_a, n_b, n_groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), text)


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def test_odd_texts(spark, odd_texts):
    texts = [*odd_texts, "a▁b", "<0x41> <s> <unk>", "  leading  and\ttabs\n", "naïve ﬁ Ａ  x", "é", "the cat " * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("links", F.lit(1)).repartition(3)
    expected = list(brute(texts))
    for common in (2.0**-18, 0.01, 2.0):  # all pairs in memory, some, none
        rows = count_links(align_tokens(docs), common).collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert tuple(row[x] for x in COLUMNS) == expected[row.doc_id]


def test_no_rows_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    assert [r.count_sum for r in count_links(align_tokens(docs)).collect()] == [4, 4]
    assert count_links(align_tokens(docs.limit(0))).count() == 0


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    rows = {r.doc_id: r for r in aligned_tokenizers(spark, sf0001).collect()}
    assert len(rows) == len(docs)
    for doc, values in zip(docs, brute([d.text for d in docs]), strict=True):
        *values, groups = values
        assert [rows[doc.doc_id][x] for x in COLUMNS[:-1]] == values
        assert rows[doc.doc_id].groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
