from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from retainery.llm.line_quality import LineModel, fit_line_model, score_quality
from retainery.llm.queries import document_quality


def brute(text):
    text = text or ""
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(x in lines[:k] for k, x in enumerate(lines)), len(repeated), failed)


def measures(row):
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_measures(table, odd_texts):
    texts = ["a\nb\n a\na\n\n\n", "one two three four five six\x1cseven one two three four five", "a b c d e " * 3, "#$ 世界 <b>",
             *(t and t[:3000] for t in odd_texts)]
    for row in score_quality(table(texts).withColumn("kept", F.lit("x")), None).collect():
        assert measures(row) == brute(texts[row.doc_id])
        assert row.kept == (not row.base_failed)
    assert score_quality(table([]), None).count() == 0


def test_best_path_equals_all_paths():
    rng = np.random.default_rng(2)
    for _ in range(50):
        model, lines = LineModel(rng.normal(size=(2, 3)), 2 * rng.normal(size=(2, 2))), rng.normal(size=(6, 3))
        scores = lines @ model.emission.T

        def total(path, scores=scores, model=model):
            return sum(scores[k, s] for k, s in enumerate(path)) + sum(model.transition[a, b] for a, b in zip(path, path[1:]))

        assert tuple(model.content(lines).astype(int)) == max(product((0, 1), repeat=6), key=total)


def test_held_out_accuracy(spark, data_dir):
    """Train on half of the labelled documents, judge the other half."""
    folder = f"{data_dir}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "labels"))
    half = F.xxhash64("doc_id") % 2 == 0
    model = fit_line_model(docs, labels.where(half))
    judged = score_quality(docs.join(labels.where(~half), "doc_id"), model).where("NOT base_failed")
    good = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert good[1] > 0.99
    assert good[0] < 0.05
    assert fit_line_model(docs, labels.where("quality = 1")) is None


def test_whole_table(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    rows = document_quality(spark, sf001).collect()
    assert all(measures(row) == brute(texts[row.doc_id]) for row in rows)
    assert all(not row.kept for row in rows if row.base_failed)
