"""The command-line runner resolves jobs and rejects unknown ones."""

import pytest

from retentionkit.__main__ import resolve
from retentionkit.plans import reports


def test_resolves_a_job():
    assert resolve("reports.churn_overview") is reports.churn_overview


@pytest.mark.parametrize("job", ["reports", "nothing.here", "reports.missing", "reports._fingerprint"])
def test_rejects_unknown_jobs(job):
    with pytest.raises(SystemExit):
        resolve(job)
