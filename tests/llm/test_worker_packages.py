"""Python workers run the corpus operators without an installed copy of the package."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {repo!r})
from lawsift.session import build_session
from lawsift.llm import jobs
spark = build_session("local[2]", "workers", **{{"spark.checkpoint.dir": tempfile.mkdtemp(), "spark.sql.shuffle.partitions": "2"}})
for job in (jobs.score_toxicity, jobs.pack_documents, jobs.encode_documents, jobs.search_benchmark, jobs.whiten_embeddings,
            jobs.group_near_duplicates, jobs.find_repeated_passages, jobs.archive_pages):
    print("rows", job.__name__, job(spark, {tables!r}).count())
spark.stop()
"""


def test_operators_ship_with_tasks(sf0001):
    repo = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    script = SCRIPT.format(repo=repo, tables=sf0001)
    elsewhere = tempfile.mkdtemp(prefix="lawsift-elsewhere-")
    out = subprocess.run([sys.executable, "-c", script], cwd=elsewhere, env=env, capture_output=True, text=True, timeout=900)
    assert out.returncode == 0, out.stderr[-3000:]
    assert out.stdout.count("rows") == 8
