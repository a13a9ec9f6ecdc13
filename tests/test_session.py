"""Where jobs write: local runs anywhere, clusters only to shared folders."""

import os
from types import SimpleNamespace

import pytest

from basketlens.session import OUTPUT_DIR_KEY, output_path


def _session(master: str, checkpoints: str | None = None, **conf: str):
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints))


def test_clusters_need_a_shared_output_folder():
    default = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    assert output_path(_session("local[4]", **default), "x").endswith("spark-warehouse/basketlens/x")
    with pytest.raises(RuntimeError, match=OUTPUT_DIR_KEY):
        output_path(_session("yarn", **default), "x")
    assert output_path(_session("yarn", **default, **{OUTPUT_DIR_KEY: "s3://b/out/"}), "x") == "s3://b/out/x"
    assert output_path(_session("yarn", **{"spark.sql.warehouse.dir": "hdfs:/w"}), "x") == "hdfs:/w/basketlens/x"


def test_clusters_without_a_named_warehouse_write_beside_their_checkpoints():
    default = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": "hdfs:/shared/"}
    assert output_path(_session("spark://m:7077", **default), "x") == "hdfs:/shared/basketlens/x"
    assert output_path(_session("local[4]", **default), "x").endswith("spark-warehouse/basketlens/x")
    named = default | {"spark.sql.warehouse.dir": "hdfs:/w"}
    assert output_path(_session("spark://m:7077", **named), "x") == "hdfs:/w/basketlens/x"


def test_a_checkpoint_folder_set_by_call_goes_before_the_configured_one():
    default = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    assert output_path(_session("yarn", "hdfs:/shared/1f3a", **default), "x") == "hdfs:/shared/basketlens/x"
    configured = default | {"spark.checkpoint.dir": "/tmp/checkpoints"}
    assert output_path(_session("yarn", "hdfs:/shared/1f3a", **configured), "x") == "hdfs:/shared/basketlens/x"
