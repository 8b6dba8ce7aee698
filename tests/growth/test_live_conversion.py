"""Tests that finding slot boundaries scales linearly with the number of steps in a task."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from shoptrail.streaming.conversion import _slot_boundaries


def test_steps_are_sorted_at_most_twice_on_average(monkeypatch):
    row_ids = np.random.default_rng(0).permutation(500_000)
    session_ids = np.where(row_ids < 100_000, -1, row_ids // 5)
    steps = pd.DataFrame(
        dict(
            session_id=session_ids, action_time=row_ids, page_id=1, slot=row_ids // 1000
        )
    )
    pdfs = (steps[start : start + 10_000] for start in range(0, len(steps), 10_000))
    stub_df = SimpleNamespace(
        schema=None, mapInPandas=lambda func, _: pd.concat(func(pdfs))
    )
    original_sort = pd.DataFrame.sort_values
    sort_sizes = []

    def spy_sort(pdf, sort_cols):
        sort_sizes.append(len(pdf))
        return original_sort(pdf, sort_cols)

    monkeypatch.setattr(pd.DataFrame, "sort_values", spy_sort)
    boundaries = _slot_boundaries(stub_df)
    expected_bounds = steps.groupby(["session_id", "slot"]).action_time.agg(
        ["min", "max"]
    )
    assert sum(sort_sizes) <= 2 * len(steps)
    assert set(expected_bounds.to_numpy().ravel()) <= set(boundaries.action_time)
    assert (boundaries.session_id == -1).sum() == 200
