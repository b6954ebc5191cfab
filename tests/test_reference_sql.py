"""Each job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from burnscape.plans import datasets, hypotheses, observations, spatial
from burnscape.plans import sql as reference_sql
from compare import duck, same_rows

JOBS = {}
for name in reference_sql.names():
    for module in (observations, datasets, hypotheses, spatial):
        job = getattr(module, name, None)
        if job is not None and getattr(job, "__module__", None) == module.__name__:
            JOBS[name] = job
            break


@pytest.mark.parametrize("name", reference_sql.names())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sf):
    d = str(data_root / sf)
    got = JOBS[name](spark, d).toPandas()
    want = duck(d).execute(reference_sql.load(name)).df()
    ok, msg = same_rows(got, want)
    assert ok, msg
