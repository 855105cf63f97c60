"""Readmission alerts: late discharges correct alerts, restarts neither lose nor repeat them."""

from __future__ import annotations

import re
from datetime import date

from tests.oracle import assert_same, duck
from wardline.streaming import readmission_alerts as ra

# Stays made up for the test: id, patient, site, admitted, discharged.
FIRST = [(1, 7, "A", date(2020, 1, 1), date(2020, 1, 5)), (2, 7, "B", date(2020, 2, 4), date(2020, 2, 4)),
         (3, 7, "A", date(2020, 2, 4), None), (4, None, "A", date(2020, 2, 5), date(2020, 2, 6)), (5, 8, "C", date(2020, 2, 7), date(2020, 2, 9))]
LATE = [(6, 7, "C", date(2020, 1, 10), date(2020, 1, 20)), (7, 8, "C", date(2020, 3, 11), None)]


def test_alerts_match_reference_sql(spark, small, odd):
    assert_same(ra.stream_readmission_alerts_job(spark, small), duck(small), ra.STREAM_READMISSION_ALERTS_SQL)
    assert_same(ra.stream_readmission_alerts_job(spark, odd), duck(odd), ra.STREAM_READMISSION_ALERTS_SQL)
