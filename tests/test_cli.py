import os
import subprocess
import sys
import tempfile

import pytest

from cinder.__main__ import resolve
from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_resolve_names_a_job():
    from cinder.plans import words
    assert resolve("words.running_word_count") is words.running_word_count
    with pytest.raises(SystemExit):
        resolve("running_word_count")


def test_command_line_run_writes_the_result():
    scratch = tempfile.mkdtemp(prefix="cinder-cli-")
    out = os.path.join(scratch, "out")
    env = dict(os.environ, PYTHONPATH=REPO)
    proc = subprocess.run(
        [sys.executable, "-m", "cinder", "movies.city_mean_duration", data_dir("sf0.001"), out,
         "--checkpoint-dir", os.path.join(scratch, "ck"), "--master", "local[2]",
         "--conf", "spark.ui.enabled=false"],
        env=env, capture_output=True, text=True, timeout=600)
    assert proc.returncode == 0, proc.stderr[-2000:]
    assert any(f.endswith(".parquet") for f in os.listdir(out))
