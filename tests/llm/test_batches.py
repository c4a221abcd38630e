import pyarrow as pa

from retainery.llm.batches import BYTES, ROWS, parts


def sizes(texts):
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    found = list(parts(iter([batch, batch.slice(0, 0)])))
    assert [text for part in found for text in part["text"].to_pylist()] == texts
    return [part.num_rows for part in found]


def test_batches_are_cut_by_rows_and_by_bytes():
    assert sizes(["a", None] * ROWS) == [ROWS, ROWS]
    assert sizes(["x" * (BYTES // 4)] * 10) == [3, 3, 3, 1]
    assert sizes(["x" * 2 * BYTES] * 2) == [1, 1]
    assert sizes([]) == []
