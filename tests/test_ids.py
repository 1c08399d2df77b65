"""Ids of created rows on long orders and outside the ranges they hold."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderledger.operators import ids


def move_id(order_no, sub):
    return ids.derived_id(ids.MOVE, F.lit(3), ids.sub_key(order_no, sub))


def test_long_orders_share_no_move_id(spark):
    lines = spark.range(1, 1201).crossJoin(spark.range(9_999_999_998, 10_000_000_000).toDF("order_no"))
    moves = lines.select(F.explode(F.array(move_id("order_no", ids.selling("id")), move_id("order_no", ids.buying("id")))).alias("id"))
    assert moves.distinct().count() == 4800
    returned = moves.select(ids.child_id(14, "id").alias("id"))
    assert returned.distinct().count() == 4800


@pytest.mark.parametrize(("order_no", "sub"), [(10**10, 1), (5, 10**5), (5, -1)])
def test_keys_outside_the_range_stop_the_job(spark, order_no, sub):
    with pytest.raises(PySparkException, match="no id can be derived"):
        spark.range(1).select(move_id(F.lit(order_no), F.lit(sub))).collect()
