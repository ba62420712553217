"""Approximate quartiles: each is a present value whose rank is within 0.01 n of the exact rank."""

from __future__ import annotations

import numpy as np
import pytest

from ovenflow.plans import forecast, sales
from ovenflow.sources.tables import read_order_lines


def rank_ok(values: np.ndarray, q: float, got: float) -> bool:
    values = np.sort(values[~np.isnan(values)])
    n = len(values)
    if got not in set(values.tolist()):
        return False
    lo = np.searchsorted(values, got, side="left")
    hi = np.searchsorted(values, got, side="right")
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_profile_rank_error(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    prof = {r.column_name: r for r in sales.approx_column_profile(spark, data_dir).collect()}
    exact = {r.column_name: r for r in sales.column_profile(spark, data_dir).collect()}
    raw = read_order_lines(spark, data_dir).toPandas()
    for name in ("pizza_id", "order_id", "quantity", "unit_price", "total_price"):
        col = raw[name].astype("float64").to_numpy()
        for q, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert rank_ok(col, q, getattr(prof[name], field)), (name, field)
        assert prof[name]["count"] == exact[name]["count"]
        for field in ("mean", "stddev", "min_number", "max_number"):
            assert prof[name][field] == pytest.approx(exact[name][field], rel=1e-12)
    assert prof["pizza_size"].p50 is None and prof["pizza_size"].min_text == exact["pizza_size"].min_text


def test_approx_target_quartiles_rank_error(spark, sf001, tmp_path):
    got = forecast.approx_target_quartiles(spark, sf001, out_dir=str(tmp_path / "a")).collect()
    data = forecast.indexed_features(spark, sf001, str(tmp_path / "b"))
    table = data.table.select("row_index", "total_quantity").toPandas().sort_values("row_index")
    y = table["total_quantity"].to_numpy(dtype="float64")
    for row in got:
        train = y[: data.plan.train_rows(row.fold)]
        assert row.train_rows == len(train)
        assert rank_ok(train, 0.25, row.q1) and rank_ok(train, 0.75, row.q3)
        assert row.lower_fence == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))
