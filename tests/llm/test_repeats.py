import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from retainery.llm.queries import repeated_passages
from retainery.llm.repeats import WIDTH, remove_repeats


def brute(texts):
    """For each text: which bytes lie in a string of WIDTH bytes that starts at two places or more."""
    data = [(text or "").encode() for text in texts]
    often = Counter(x[k:k + WIDTH] for x in data for k in range(len(x) - WIDTH + 1))
    out = []
    for x in data:
        gone = bytearray(len(x))
        for k in range(len(x) - WIDTH + 1):
            if often[x[k:k + WIDTH]] > 1:
                gone[k:k + WIDTH] = b"\1" * WIDTH
        out.append(gone)
    return data, out


def prose(seed, size):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeinrstlé", k=rng.randint(2, 9))) for _ in range(size))


def check(rows, texts):
    data, gone = brute(texts)
    for row in rows:
        mask = gone[row.doc_id]
        kept = bytes(b for b, g in zip(data[row.doc_id], mask, strict=True) if not g)
        assert bytes(row.kept) == kept
        assert row.n_bytes == len(mask)
        assert sum(s.end - s.start for s in row.removed) == sum(mask)
        assert len(row.removed) == bytes(b"\0" + mask).count(b"\0\1")


def test_equals_a_search_of_every_window(table):
    shared = prose(1, 200)
    texts = [prose(k, 300) for k in range(10, 22)]
    texts += [prose(2, 90) + shared + prose(3, 50), shared, prose(4, 10) + shared[:-7] + prose(5, 99), shared[5:] + "." + shared[:500]]
    texts += [prose(6, 400), prose(6, 400), prose(6, 400)[:900] + "!" + prose(6, 400)[900:], None, "", "x" * 399, "x" * 2000, "ab" * 500]
    texts += [texts[12][: 399 + k] for k in range(4)] + [shared[100:499], shared[:800] + shared[300:]]
    rows = remove_repeats(table(texts)).collect()
    assert len(rows) == len(texts)
    check(rows, texts)


def test_odd_texts(table, odd_texts):
    short = [text and text[:9000] for text in odd_texts]
    check(remove_repeats(table(short).withColumn("removed", F.lit(1))).collect(), short)
    assert remove_repeats(table([])).count() == 0
    assert remove_repeats(table(odd_texts)).count() == len(odd_texts)


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    data, gone = brute([d.text for d in docs])
    expected = {d.doc_id: (sum(g), hashlib.sha256(bytes(b for b, x in zip(t, g, strict=True) if not x)).hexdigest())
                for d, t, g in zip(docs, data, gone, strict=True)}
    found = {r.doc_id: (r.n_removed, r.kept_sha256) for r in repeated_passages(spark, sf0001).collect()}
    assert found == expected
    assert any(removed for removed, _ in found.values())
