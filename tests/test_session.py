"""Shuffle and scan sizing follows the input size and the cluster's cores."""

from shoplens.session import MB, fit_to_input, folder_bytes, scale_conf
from tests.conftest import tables_dir

TB = 1 << 40


def test_large_input_gets_many_partitions_and_wide_splits():
    conf = scale_conf(100 * TB, 8000)
    partitions = int(conf["spark.sql.shuffle.partitions"])
    assert partitions % 8000 == 0
    # about a quarter of the input is shuffled, at most 256 MB per partition before coalescing
    assert 100 * TB * 0.25 / partitions <= 256 * MB
    assert conf["spark.sql.files.maxPartitionBytes"] == "512MB"


def test_small_input_keeps_two_waves():
    conf = scale_conf(3 * MB, 8)
    assert conf["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.files.maxPartitionBytes"] == "128MB"


def test_fit_to_input_sets_the_session(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        folder = tables_dir("sf0.001")
        assert folder_bytes(spark, folder) > 0
        conf = fit_to_input(spark, folder)
        assert spark.conf.get("spark.sql.shuffle.partitions") == conf["spark.sql.shuffle.partitions"]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
