"""Quality scores on labels that they never learned from."""

from __future__ import annotations

import numpy as np
import pytest

from fleet_health.llm import quality
from fleet_health.sources.tables import load_table


def ranking(scores: np.ndarray, labels: np.ndarray) -> float:
    """Share of (good, bad) pairs in which the good text scores higher; ties count half."""
    good, bad = scores[labels == 1], np.sort(scores[labels == 0])
    below = np.searchsorted(bad, good, "left") + np.searchsorted(bad, good, "right")
    return float(below.mean() / 2 / len(bad))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_quality(spark, data_root, size):
    folder = f"{data_root}/{size}"
    rows = quality.quality_scores(spark, folder).join(load_table(spark, folder, "labels"), "doc_id")
    table = rows.filter("held_out and quality in (0, 1)").select("score", "quality", "predicted").toPandas()
    scores, labels = table["score"].to_numpy(), table["quality"].to_numpy()
    assert ranking(scores, labels) > 0.95
    assert (table["predicted"] == labels).mean() > 0.9
    assert table["predicted"][labels == 1].mean() > 0.9


def test_fit_settles_on_labels_that_a_line_parts():
    rnd = np.random.default_rng(2)
    features = np.column_stack([rnd.normal(0, 0.01, 4000), rnd.uniform(0.1, 0.9, 4000), rnd.uniform(0.1, 0.9, 4000), rnd.normal(6, 2, 4000)])
    labels = (features[:, 0] > 0).astype(float)
    model = quality.QualityModel(b"", b"", *quality._calibrate(features, labels))
    assert np.mean((model.scores(features) > 0.5) == labels) > 0.99
