"""The command-line runner runs any job by name."""

from __future__ import annotations

from yearcast.__main__ import main
from yearcast.plans.catalog import JOBS


def test_catalog_names_every_job():
    for name in ("song_profile", "bank_age_histogram", "song_label_features", "elastic_net_grid_cv",
                 "elastic_net_holdout", "gradient_descent_holdout", "polynomial_grid_cv"):
        assert name in JOBS


def test_runner_prints_and_writes(spark, sf0001, scratch_dir, capsys):
    assert main(["song_profile", sf0001, "--show", "1", "--output", f"{scratch_dir}/profile"]) == 0
    assert "n_rows" in capsys.readouterr().out
    assert spark.read.parquet(f"{scratch_dir}/profile").first()["n_rows"] > 0


def test_runner_passes_the_state_folder(spark, sf0001, scratch_dir):
    assert main(["elastic_net_grid_cv", sf0001, "--show", "0", "--state", f"{scratch_dir}/cv"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/cv/fold_scores").count() == 250
    assert main(["elastic_net_grid_cv", sf0001, "--show", "0", "--state", f"{scratch_dir}/cv"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/cv/fold_scores").count() == 250
