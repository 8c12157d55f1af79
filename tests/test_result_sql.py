"""Every job that has a result SQL statement returns the same rows as DuckDB,
on the regular tables and on the small copy with nulls and repeated keys."""

import importlib
import pkgutil

import pytest

import qagauge.plans as plans
from compare import assert_same_rows
from conftest import duck_for


def _cases():
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"qagauge.plans.{info.name}")
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = attr[:-4].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, attr, id=job)


CASES = list(_cases())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,attr", CASES)
def test_job_matches_result_sql(spark, module, job, attr, folder_name, request):
    folder = request.getfixturevalue("sf001" if folder_name == "sf0.01" else "odd")
    sql = getattr(module, attr)
    df = getattr(module, job)(spark, folder)
    expected = duck_for(folder).execute(sql)
    names = [d[0] for d in expected.description]
    rows = df.select(*names).collect()
    assert_same_rows(rows, expected.fetchall())
