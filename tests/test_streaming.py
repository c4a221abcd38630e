import os
import tempfile

from retainery.sources.tables import read_table
from retainery.streaming.uploads import daily_check_counts, run_daily_checks


def test_stream_matches_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="stream-")
    streamed = run_daily_checks(spark, sf0001, os.path.join(base, "sink"), os.path.join(base, "ck"),
                                file_pattern="player_uploads.parquet")
    batch = daily_check_counts(read_table(spark, sf0001, "player_uploads"))
    closed = {r.day: r for r in streamed.collect()}
    assert closed, "the watermark should have closed some days"
    expected = {r.day: r for r in batch.collect()}
    for day, row in closed.items():
        assert row == expected[day]
    # A rerun continues from the checkpoint and adds nothing new.
    again = run_daily_checks(spark, sf0001, os.path.join(base, "sink"), os.path.join(base, "ck"),
                             file_pattern="player_uploads.parquet")
    assert again.count() == len(closed)
