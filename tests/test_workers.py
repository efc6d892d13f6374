"""Python workers run the XML helpers without an installed copy of the package."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {repo!r})
from lawsift.session import build_session
from lawsift.plans import assembly
spark = build_session("local[2]", "workers", **{{"spark.checkpoint.dir": tempfile.mkdtemp()}})
print("rows", assembly.assembly_rejects(spark, {tables!r}).count(), assembly.unplaced_fragments(spark, {tables!r}).count(), assembly.root_anchor_inventory(spark, {tables!r}).count())
spark.stop()
"""


def test_helpers_ship_with_tasks(sf0001):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    elsewhere = tempfile.mkdtemp(prefix="lawsift-elsewhere-")
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(repo=repo, tables=sf0001)],
        cwd=elsewhere,
        env=env,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows" in out.stdout
