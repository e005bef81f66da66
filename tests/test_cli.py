"""The command-line runner resolves jobs by module and function name."""

from __future__ import annotations

import pytest

from implicit_recs.__main__ import _resolve
from implicit_recs.plans import reports


def test_resolves_a_plan_function():
    assert _resolve("reports.top_artists") is reports.top_artists


@pytest.mark.parametrize("name", ["reports", "reports.nothing_here", "os.system", "reports._single_user"])
def test_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        _resolve(name)
