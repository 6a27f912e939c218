"""Reports, rule ingestion and request-log queries against independent SQL statements."""

from __future__ import annotations

import os

import pytest

from grantflow.operators import requests
from grantflow.plans import batch
from tests import fixture
from tests.compare import plan_text


def test_callers_are_counted_without_repeating_their_requests(spark):
    # Invented log: request 1 was delivered twice, bob's only request has no endpoint.
    calls = [(1, "ann", "/a"), (1, "ann", "/a"), (2, "ann", "/b"), (3, "ann", "/b"), (4, "bob", None), (5, None, "/a")]
    log = [(i, None, name, audience, "GET", "/") for i, name, audience in calls]
    seen = requests.caller_first_last_seen(fixture.snapshot(spark, api_requests=log))
    assert sorted(tuple(r) for r in seen.collect()) == [("ann", None, None, 3, 2), ("bob", None, None, 1, 0)]
    assert "Expand" not in plan_text(seen)
