"""The command line lists and runs named queries."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_list_names_every_query():
    from cardiostream.plans.catalog import QUERIES

    out = subprocess.run([sys.executable, "-m", "cardiostream", "list"], cwd=REPO, check=True,
                         capture_output=True, text=True).stdout
    assert {line.split()[0] for line in out.splitlines() if line.strip()} == set(QUERIES)


def test_run_writes_a_result(sf0001, scratch_dir):
    out = f"{scratch_dir}/chart"
    subprocess.run([sys.executable, "-m", "cardiostream", "run", "dashboard_gender_counts", sf0001,
                    "--out", out, "--master", "local[2]"], cwd=REPO, check=True, capture_output=True,
                   env={**os.environ, "PYTHONPATH": REPO}, timeout=300)
    assert any(name.endswith(".parquet") for name in os.listdir(out))
