"""The change log of the streaming sinks."""

from __future__ import annotations

from edgeboard.streaming.changelog import batch_writer, read_changes


def test_a_replayed_batch_counts_once(spark, tmp_path):
    write = batch_writer(str(tmp_path), lambda batch, _: batch)
    for batch_id in (0, 1, 1):
        write(spark.range(5), batch_id)
    assert read_changes(spark, str(tmp_path)).count() == 10


def test_a_batch_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(number):
        computed.add(1)
        return (number,)

    batch = spark.createDataFrame(spark.sparkContext.range(6, numSlices=2).map(counted), "id long")
    batch_writer(str(tmp_path), lambda b, _: b.union(b.where("id > 2")))(batch, 0)
    assert read_changes(spark, str(tmp_path)).count() == 9
    assert computed.value == 6
