"""Every batch job against its reference SQL, on three table sets.

``sf0.001`` and ``sf0.01`` are clean scale steps; ``odd`` holds nulls,
repeated rows and repeated keys.
"""

import os

import pytest

from cdrscope.plans import jobs
from cdrscope.plans.reference_sql import (RATE_HISTORY_DSLAM, RATE_HISTORY_SQL,
                                          sql_text)
from compare import assert_same_rows
from conftest import data_root

TABLE_SETS = ["sf0.001", "sf0.01", "odd"]


def _dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_rate_history_matches_sql_in_order(spark, table_set):
    df = jobs.rate_history_report(spark, _dir(table_set), dslam=RATE_HISTORY_DSLAM)
    assert_same_rows(df, _dir(table_set), sql_text(RATE_HISTORY_SQL), ordered=True)
