import random
import re
from itertools import permutations

import numpy as np

from retainery.llm.filter_audit import audit_filters, positional_counts
from retainery.llm.queries import filter_interactions


def fails(texts):
    """The filters that each text fails, worked out one by one; ``texts`` are in the order of their ids."""
    seen = set()
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in seen}
        seen.add(text)
        yield {name for name, failed in tests.items() if failed}


def run_orders(docs, good, toxic):
    """Apply the filters to ``docs`` (id, source, text) in every order, document by document."""
    docs = sorted(docs)
    failed = dict(zip([d[0] for d in docs], fails([d[2] or "" for d in docs]), strict=True))
    rows, removed_by = {}, {}
    for part in {d[1] or "" for d in docs}:
        ids = [d[0] for d in docs if (d[1] or "") == part]
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                out = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(out)
                rows[part, "".join(order), step] = [
                    len(left), len(out), sum(name in failed[k] for k in ids) - len(out), sum(failed[k] == {name} for k in ids),
                    len(good & set(out)), len(toxic & set(out))]
    return {key: (*row, removed_by[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def found(result):
    rows = [tuple(r) for r in result.collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


def test_positional_counts():
    words = np.random.default_rng(0).integers(0, 2**32, 1001, np.uint32)
    for n in (0, 1, 2, 3, 4, 1001):
        assert positional_counts(words[:n]).tolist() == [int((words[:n] >> bit & 1).sum()) for bit in range(32)]


def test_every_order_on_odd_rows(spark, odd_texts):
    rng = random.Random(1)
    plain = " ".join(f"w{k}" for k in range(60))
    texts = [*odd_texts, *odd_texts[:9], plain, plain, plain + " $", plain.upper(), "Abc", "a " * 60]
    docs = [(k, rng.choice(["s", None, "t"]), text) for k, text in enumerate(texts)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, len(docs) + 5, 2)]
    result = audit_filters(spark.createDataFrame(docs, "doc_id long, source string, text string").repartition(3),
                           spark.createDataFrame(labels, "doc_id long, quality long, toxic long"))
    good, toxic = {r[0] for r in labels if r[1] == 1}, {r[0] for r in labels if r[2] == 1}
    assert found(result) == run_orders(docs, good, toxic)


def test_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "s", "x"), (None, "s", "x"), (3, "s", "x"), (3, "s", "x"), (None, "s", "y")],
                                 "doc_id long, source string, text string")
    labels = spark.createDataFrame([(3, 0, 1), (3, 1, 0)], "doc_id long, quality long, toxic long")
    kept, removed, _, _, good, toxic, _ = found(audit_filters(docs, labels))["s", "EABCD", 1]
    assert (kept, removed, good, toxic) == (3, 2, 0, 0)
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "source", "text").collect()
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").collect()
    good, toxic = {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1}
    assert found(filter_interactions(spark, sf0001)) == run_orders(map(tuple, docs), good, toxic)
