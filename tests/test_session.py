"""Where jobs keep their intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from shelfrec import session


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_checkpoint_dir(SimpleNamespace(sparkContext=SimpleNamespace(master="yarn")))
    assert [session.is_local(m) for m in ("local", "local[*]", "local-cluster[2,1,1024]", "spark://host:7077")] == [
        True, True, False, False]
