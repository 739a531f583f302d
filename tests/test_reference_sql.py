"""Every plan with reference SQL returns the same rows as DuckDB running that SQL,
on the small tables and on the copy with NULLs, repeats and duplicate keys."""

import pytest

from helpers import duck_rows, rows_of
from pluvio.plans import (
    dashboard,
    exports,
    lines,
    modelling,
    monthly,
    rankings,
    reference_sql,
    reference_sql_names,
    stations,
)

MODULES = (monthly, rankings, dashboard, lines, exports, modelling, stations)


def plan(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_plan_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of(plan(name)(spark, data_dir))
    want = duck_rows(data_dir, reference_sql(name))
    assert got == want
