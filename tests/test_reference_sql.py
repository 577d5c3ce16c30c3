"""Every dataset with reference SQL returns the same rows as that SQL, on two table folders."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tickbars import runs
from tickbars.operators.sql import available, read_sql

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = str(data_root / folder)
    df = getattr(runs, name)(spark, tables_dir)
    assert_same_rows(df, read_sql(name), tables_dir)
