"""Tests that commits are atomic and earlier snapshots remain readable."""

from pathlib import Path

import pytest
from streamledger.sources.files import HadoopFileSystem, new_staging_path
from tests.compare import rows


def test_only_one_concurrent_publish_to_same_target_succeeds(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    target = str(tmp_path / "target")
    staging_paths = {
        name: new_staging_path(str(tmp_path)) for name in ("winner", "loser")
    }
    for name, staging_path in staging_paths.items():
        fs.write_text(f"{staging_path}/name", name)
    assert fs.publish(staging_paths["winner"], target)

    stale_exists_results = iter([False])
    fs.exists = lambda path: next(stale_exists_results, Path(path).exists())
    assert not fs.publish(staging_paths["loser"], target)
    assert fs.read_text(f"{target}/name") == "winner"
