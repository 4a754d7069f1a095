"""The delivery audit against sets built in Python; the cleaned history against its statement."""

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tests.oracle import  check_against_sql
from tubewatch.plans import stream_jobs


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def test_analysis_table(spark, base):
    check_against_sql(stream_jobs.analysis_ready_history(spark, base), base,
                      stream_jobs.ANALYSIS_READY_HISTORY_SQL, "analysis")
