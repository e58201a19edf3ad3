"""Tests that jobs return the same rows when shuffle output and cached blocks are lost mid-run."""

import pytest

from tests.support.compare import assert_same_table
from tests.support.losses import losing_executors
from wharfinger.queries import ads, readership, receivables


@pytest.mark.parametrize(
    "job",
    [receivables.job_actions_daily, ads.job_ads_daily, readership.reader_identities],
)
def test_job_recovers_from_repeated_executor_loss(spark, table_root, job):
    data_dir = str(table_root / "sf0.001")
    with losing_executors(spark, stages_between=5) as executor_losses:
        actual = job(spark, data_dir).toArrow()
    assert len(executor_losses) > 1
    assert_same_table(actual, job(spark, data_dir).toArrow())
