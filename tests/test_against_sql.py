"""Each job equals its check SQL, run by DuckDB over the same tables.

Runs on the smallest table set and on the odd copy (nulls, repeated rows,
repeated keys) next to it.
"""

import os

import pytest

from reviewlake import jobs
from reviewlake.plans import reports as R
from reviewlake.plans import star as S
from tests.conftest import duck

ORDERED = {
    "rating_trends": (jobs.rating_trends, R.RATING_TRENDS_SQL),
    "helpfulness_analysis": (jobs.helpfulness_analysis, R.HELPFULNESS_ANALYSIS_SQL),
    "verified_vs_unverified": (jobs.verified_vs_unverified, R.VERIFIED_VS_UNVERIFIED_REPORT_SQL),
    "vine_program_impact": (jobs.vine_program_impact, R.VINE_PROGRAM_IMPACT_SQL),
    "product_performance": (jobs.product_performance, R.PRODUCT_PERFORMANCE_SQL),
}


def _folders(data_dir):
    folders = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    return path


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_reports_match_in_order(spark, folder, name):
    job, sql = ORDERED[name]
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = [tuple(r) for r in duck(folder).sql(sql).fetchall()]
    assert got == want
