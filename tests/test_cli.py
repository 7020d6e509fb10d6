"""The job catalogue and command-line runner."""

from followcast.__main__ import main, parse
from followcast.jobs import catalogue


def test_catalogue_lists_jobs_only():
    jobs = catalogue()
    for name in ("daily_follow_stats", "follow_rates_7d", "train_follow_ranker", "rerank_candidates_top50"):
        assert name in jobs
    assert not any(n.startswith("build_") or n.endswith("_sql") for n in jobs)


def test_parse_params():
    args, params = parse(["follow_rates_7d", "/data", "--end", "2026-03-20"])
    assert args.job == "follow_rates_7d" and args.data_dir == "/data" and params == {"end": "2026-03-20"}


def test_runs_a_job(spark, sf001, capsys):
    assert main(["follow_rates_7d", sf001, "--end", "2026-03-20"]) == 0
    assert "follow_rates_7d:" in capsys.readouterr().out
    assert main(["no_such_job", sf001]) == 2
