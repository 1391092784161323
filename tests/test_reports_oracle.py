import os

import pytest

from oracle import assert_same
from wattlab.plans import reports as R

NAMES = [
    "latest_measurements", "merge_exports", "collapse_containers", "flag_outliers", "drop_outliers",
    "outlier_rate", "convert_units", "clean_runs", "cell_means", "select_metrics", "run_counts",
    "run_count_histogram", "box_stats", "language_means", "benchmark_means", "energy_breakdown",
    "io_heavy_means", "startup_overhead", "disk_summary", "rank_within_benchmark", "top_k",
    "normalized_ranking", "ratio_to_winner", "ratio_to_baseline", "winner_spread", "pairwise_ratios",
    "near_winner_cluster", "threshold_tiers", "median_quadrants", "benchmark_summary", "runs_with_means",
    "with_display_names", "with_execution_model", "slice_cells", "write_results", "run_count_matrix", "energy_grid",
    "outlier_fences", "select_all_metrics", "language_quadrants", "disk_time_quadrants",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, name, sf):
    tables_dir = os.path.join(data_root, sf)
    job = getattr(R, f"{name}_job")
    sql = getattr(R, f"{name.upper()}_SQL")
    assert_same(job(spark, tables_dir), sql, tables_dir, ["run_exports"])
