"""Trees on level numbers agree with Spark's own trees on one-hot slots."""

import random
from tablelens.operators.trees import in_blocks


def test_slots_take_no_more_bytes_than_they_need(spark, tmp_path):
    def stored(levels):
        rows = spark.createDataFrame([(float(i % 2), i, i % levels) for i in range(600)], "label double, key long, slot int").coalesce(1)
        return sum(len(r.slots) for r in in_blocks(rows, f"{tmp_path}/{levels}").collect())

    assert (stored(200), stored(300)) == (600, 1200)
