"""The command line runs a job by name with its parameters."""

from __future__ import annotations

import pytest

from nearscore.__main__ import JOBS, main


def test_every_job_is_listed():
    assert {"listing_scores", "top_listings", "city_listing_load", "page_links"} <= set(JOBS)
    assert not any(name.startswith("_") for name in JOBS)
    assert "stored_rankings" not in JOBS


def test_runs_a_job_with_parameters(spark, small_dir, capsys):
    main(["top_listings", small_dir, "--city", "Vellmont", "--category", "Shopping", "--show", "3"])
    out = capsys.readouterr().out
    assert "Vellmont" in out and "Shopping" in out


def test_rejects_parameters_a_job_does_not_take(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["radius_pairs", small_dir, "--city", "Vellmont"])
