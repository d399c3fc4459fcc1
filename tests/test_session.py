import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from hourcast.kernels.unit_root import p_value
from hourcast.session import (
    run_concurrently,
    materialize,
    new_scratch_path,
    get_shared_dir,
)


def make_session_without_shared_dir(master):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = None
    return spark


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_without_shared_dir("yarn"))


def test_local_session_sets_default_checkpoint_dir():
    spark = make_session_without_shared_dir("local[2]")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(get_shared_dir(spark))


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_task_code_runs_without_importing_the_package(tmp_path):
    worker_script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)(3), 'hourcast' in sys.modules)"
    pickled_func = cloudpickle.dumps(p_value)
    output = subprocess.check_output(
        [sys.executable, "-c", worker_script], input=pickled_func, cwd=tmp_path
    )
    assert output.split() == [b"1.0", b"False"]
