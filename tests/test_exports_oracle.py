import pytest

from oracle import assert_same
from wattlab.plans import energy_jobs as J
from wattlab.plans import exports as X

CASES = [
    ("scan_phase_stats", X.scan_phase_stats_job, X.SCAN_PHASE_STATS_SQL),
    ("workload_phases", X.workload_phases_job, X.WORKLOAD_PHASES_SQL),
    ("in_time_range", X.in_time_range_job, X.IN_TIME_RANGE_SQL),
    ("for_run", X.for_run_job, X.FOR_RUN_SQL),
    ("with_metric_key", X.with_metric_key_job, X.WITH_METRIC_KEY_SQL),
    ("split_phase_labels", X.split_phase_labels_job, X.SPLIT_PHASE_LABELS_SQL),
    ("resolve_dimensions", X.resolve_dimensions_job, X.RESOLVE_DIMENSIONS_SQL),
    ("dedup_metrics", X.dedup_metrics_job, X.DEDUP_METRICS_SQL),
    ("phase_metric_maps", X.phase_metric_maps_job, X.PHASE_METRIC_MAPS_SQL),
    ("metric_keys", X.metric_keys_job, X.METRIC_KEYS_SQL),
    ("export_batch", X.export_batch_job, X.EXPORT_BATCH_SQL),
    ("export_rejects", X.export_rejects_job, X.EXPORT_REJECTS_SQL),
    ("export_run", X.export_run_job, X.EXPORT_RUN_SQL),
    ("export_time_range", X.export_time_range_job, X.EXPORT_TIME_RANGE_SQL),
    ("latest_phases", X.latest_phases_job, X.LATEST_PHASES_SQL),
    ("export_wide", X.export_wide_job, X.EXPORT_WIDE_SQL),
    ("energy_ranking", J.energy_ranking_job, J.ENERGY_RANKING_SQL),
    ("net_energy", J.net_energy_job, J.NET_ENERGY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_export_matches_sql(spark, data_root, name, job, sql, sf):
    import os
    tables_dir = os.path.join(data_root, sf)
    assert_same(job(spark, tables_dir), sql, tables_dir, ["phase_stats"])
