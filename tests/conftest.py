"""The Spark session that all tests share."""

from __future__ import annotations

import pytest

from litmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", "litmill-tests", 8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
