"""The working folder of a session that names none."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from procurespark.session import local_session, run_folder
spark = local_session(1)
assert spark.conf.get("spark.checkpoint.dir", None) is None
one, two = run_folder(spark, "x"), run_folder(spark, "x")
assert one != two and one.rsplit("/", 1)[0] == two.rsplit("/", 1)[0]
spark.range(3).write.parquet(one)
assert spark.read.parquet(one).count() == 3
"""


def test_a_local_session_without_a_checkpoint_folder_gets_a_private_one(tmp_path):
    # A process of its own, as the setting of a running session cannot be taken back.
    library = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": library}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
