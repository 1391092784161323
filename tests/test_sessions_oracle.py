import os

import pytest

from oracle import assert_same
from wattlab.plans.energy_jobs import CAMPAIGN_DRIFT_SQL, CAMPAIGN_FOOTPRINT_SQL, campaign_drift_job, campaign_footprint_job


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_campaign_drift_matches_sql(spark, data_root, sf):
    tables_dir = os.path.join(data_root, sf)
    assert assert_same(campaign_drift_job(spark, tables_dir), CAMPAIGN_DRIFT_SQL, tables_dir, ["run_exports", "campaigns"]) > 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_campaign_footprint_matches_sql(spark, data_root, sf):
    tables_dir = os.path.join(data_root, sf)
    assert assert_same(campaign_footprint_job(spark, tables_dir), CAMPAIGN_FOOTPRINT_SQL, tables_dir, ["phase_stats", "campaigns"]) > 0
