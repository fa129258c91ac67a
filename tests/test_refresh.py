import math

import pytest

from emporia.plans import refresh
from emporia.plans.layers import Layers
from emporia.plans.marts import build_marts
from emporia.sources.layout import LakeLayout, SnapshotFolder
from tests.conftest import data_dir


def same(a, b):
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


def test_marts_equal_a_full_rebuild_however_landings_fall_into_runs(spark, tmp_path, monkeypatch):
    """The second run is stopped while it publishes, and done again with more landings."""
    folder = data_dir("odd")
    stamps = sorted(r[0] for r in spark.read.parquet(f"{folder}/order_lines.parquet").select("ingestion_timestamp").distinct().collect())
    lake, bronze = LakeLayout(str(tmp_path)), SnapshotFolder(folder)
    assert refresh.refresh(spark, bronze, lake, stamps[len(stamps) // 2]) == 1

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "export_mart", stop)
        refresh.refresh(spark, bronze, lake, stamps[len(stamps) * 3 // 4])
    assert refresh.refresh(spark, bronze, lake) == 2
    assert refresh.refresh(spark, bronze, lake) == 2  # nothing new

    for name, build in build_marts(Layers.from_snapshots(spark, folder)).items():
        expected = build()
        found = spark.read.parquet(lake.curated(name)).select(*expected.columns)
        order = lambda rows: sorted(rows, key=lambda r: [(v is not None, str(v)) for v in r[:2]])
        pairs = list(zip(order(found.collect()), order(expected.collect()), strict=True))
        assert pairs and all(same(a, b) for row, other in pairs for a, b in zip(row, other)), name
