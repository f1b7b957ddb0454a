"""Modes of a made-up mixture are found, and values can be turned back."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from quarry.plans import credit_modes
from quarry.sources.tables import read_table


def test_modes_of_a_known_mixture(spark):
    # Made-up values: two humps and a code.
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(-50, 4, 6000), rng.normal(30, 2, 3000), np.full(1000, 9999.0)])
    values = credit_modes.long_values(spark.createDataFrame(pd.DataFrame({"id": range(len(x)), "x": x})), "id", ["x"])
    modes = credit_modes.column_modes(values, modes=3).first().modes
    assert [m.weight for m in modes] == pytest.approx([0.6, 0.3, 0.1], abs=0.01)
    assert [m.mean for m in modes] == pytest.approx([-50, 30, 9999], abs=0.3)
    assert [m.std for m in modes[:2]] == pytest.approx([4, 2], abs=0.2)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_laws(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = credit_modes.credit_mode_normalize(spark, tables).toPandas()
    values = credit_modes.long_values(read_table(spark, tables, "applications"), "app_id", credit_modes.MODE_COLUMNS).toPandas()
    both = got.merge(values, on=["app_id", "column"])
    assert len(both) == len(got) == len(values) and (both["mode_std"] > 0).all()
    cut = both["value"].abs() >= 0.99
    assert (cut.groupby(both["column"]).mean() <= 0.02).all()
    back = both["mode_mean"] + 4 * both["mode_std"] * both["value"]
    np.testing.assert_allclose(back[~cut], both["x"][~cut], rtol=1e-9, atol=1e-6)
    for _, mode in both.groupby(["column", "mode"]):
        assert len(mode) < 1000 or abs(mode["x"].mean() - mode["mode_mean"].iloc[0]) < mode["mode_std"].iloc[0] / 4
        assert mode["x"].nunique() == 1 or not (mode["x"] == 365243).any()
