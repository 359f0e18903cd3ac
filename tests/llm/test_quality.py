"""Fitting the grades needs little more memory than the features themselves."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from pricewake.llm import quality


def test_fit_copies_only_features_that_tell_grades_apart():
    rng = np.random.default_rng(1)
    grades = np.arange(2000) % 3
    texts = [np.unique(np.append(rng.integers(10, 2**63, 1000, np.uint64), np.uint64(g))).tobytes() for g in grades]
    batch = pd.DataFrame({"grade": grades, "features": texts})
    tracemalloc.start()
    found = next(quality.fit_task(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(found["names"][0], np.uint64).tolist() == [0, 1, 2]
    assert peak < 4 * sum(map(len, texts))
