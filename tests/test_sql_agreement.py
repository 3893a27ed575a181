"""Each report against its SQL statement, over the small and the odd test tables."""

from __future__ import annotations

import os

import pytest

from tavola.plans import delivery, identities, ingredients, loading, loyalty, mining, pricing, quality, volumes
from tavola.streaming import jobs as streams
from tests.conftest import as_bag, duck_over

MODULES = [loyalty, identities, volumes, delivery, ingredients, pricing, quality, mining, loading, streams]


def _pairs():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(module, f"{name}_job"):
                    yield pytest.param(module, name, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}")


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", list(_pairs()))
def test_report_matches_sql(spark, data_root, folder, module, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    df = getattr(module, f"{name}_job")(spark, base)
    expected = duck_over(base).execute(getattr(module, f"{name.upper()}_SQL")).fetchall()
    assert as_bag(df.collect()) == as_bag(expected)
