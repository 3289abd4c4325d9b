"""The streamed customer history, whatever the order of arrival and the cut into runs."""

from __future__ import annotations

import os

from starkit.plans.customer_stream import CUSTOMER_HISTORY_STREAM_SQL, customer_history_stream
from tests.conftest import rows_equal


def test_history_does_not_depend_on_arrival(spark, duck, root, tmp_path):
    expected = duck.execute(CUSTOMER_HISTORY_STREAM_SQL).fetchall()
    whole = customer_history_stream(spark, root, f"{tmp_path}/whole").collect()
    rows_equal(whole, expected)
    assert len({r.customer_key for r in whole}) == len(whole)

    updates = spark.read.parquet(f"{root}/customer_updates.parquet")
    spark.read.parquet(f"{root}/customer_master.parquet").write.parquet(f"{tmp_path}/raw/customer_master.parquet")
    parts = updates.randomSplit([0.3, 0.5, 0.2], seed=3)
    out, keys = f"{tmp_path}/parts", {}
    for n, part in enumerate(reversed(parts)):
        part.repartition(2).write.mode("append").parquet(f"{tmp_path}/raw/customer_updates.parquet")
        found = customer_history_stream(spark, f"{tmp_path}/raw", out).collect()
        now = {(r.customer_id, r.effective_date): r.customer_key for r in found}
        assert now.items() >= keys.items()  # versions that stay keep their keys
        keys = now
        assert len(os.listdir(f"{out}/table/log")) == n + 2
    assert found == whole
    assert customer_history_stream(spark, f"{tmp_path}/raw", out).collect() == whole
    assert len(os.listdir(f"{out}/table/log")) == 4  # nothing new, nothing written
