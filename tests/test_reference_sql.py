"""Every query that has a SQL statement gives the same rows from Spark and from DuckDB."""

from __future__ import annotations

import os

import pytest

from capitrack import jobs
from capitrack import toolkit
from capitrack.plans import reference_sql
from capitrack.toolkit import jobs as toolkit_jobs
from tests.compare import diff, duck, rows_of_spark, rows_of_sql
from tests.conftest import data_root

STATEMENTS = reference_sql()
TOOLKIT_STATEMENTS = toolkit.reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, root)
    want_rows = rows_of_sql(duck(root), STATEMENTS[name])
    got_rows = rows_of_spark(got)
    assert not diff(got_rows, want_rows), diff(got_rows, want_rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TOOLKIT_STATEMENTS))
def test_general_operator_matches_sql(spark, name, folder):
    root = os.path.join(data_root(), folder)
    got = getattr(toolkit_jobs, name)(spark, root)
    want_rows = rows_of_sql(duck(root), TOOLKIT_STATEMENTS[name])
    got_rows = rows_of_spark(got)
    assert not diff(got_rows, want_rows), diff(got_rows, want_rows)
