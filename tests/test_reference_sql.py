"""Each job with reference SQL returns the same rows as that SQL, on the
sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

import os

import pytest

from compare import spark_vs_sql
from fieldops import entrypoints
from fieldops.reference_sql import reference_names, reference_sql

NAMES = [n for n in reference_names() if hasattr(entrypoints, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    problems = spark_vs_sql(getattr(entrypoints, name)(spark, path), reference_sql(name), path)
    assert not problems, "\n".join(problems)
