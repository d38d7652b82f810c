"""Session helpers."""

from __future__ import annotations

from pacekeeper.session import cluster_settings


def test_cluster_settings_scale_with_input():
    small = cluster_settings(1 << 30, 8)
    big = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (2 << 30)
    # map tasks times shuffle partitions is what Spark's driver keeps track of
    tasks = (100 << 40) // int(big["spark.sql.files.maxPartitionBytes"])
    assert tasks * int(big["spark.sql.shuffle.partitions"]) < 10 ** 10
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
