"""Every job runs over the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from stakelens import jobs
from tests.conftest import data_dir

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:3] == ["spark", "source_dir", "store"]
)


def test_every_job_is_listed():
    assert len(JOBS) >= 80


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_rows(spark, name):
    result = getattr(jobs, name)(spark, data_dir("odd"))
    rows = result.collect()
    assert all(len(r) == len(result.columns) for r in rows)
