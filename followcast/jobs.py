"""Catalogue of the runnable jobs by name, for schedulers and the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from followcast.plans import behaviour, features, graph, history, model, nightly, quality, ranking, sketches, stats

# Job functions ``(spark, data_dir, **params) -> DataFrame`` per plan module.
JOBS = {
    stats: (
        "follow_events", "add_impressions", "card_impressions", "last_follow_per_pair",
        "first_impression_per_pair", "attributed_impressions", "daily_follow_stats",
        "restate_daily_stats_day", "daily_follow_stats_by_alg", "labelled_samples", "follow_rates_7d",
        "rolling_follow_rates", "creator_leaderboard_7d", "surface_funnel_daily", "alg_conversion_comparison",
        "creator_impression_skew", "rate_profile", "estimate_rate_prior", "fit_rate_prior_mle",
        "next_day_follow_gap",
    ),
    features: (
        "parse_follower_counts", "parse_post_meta", "keyed_creator_factors", "recent_original_post_counts",
        "post_type_mix", "factor_vector_check", "creator_feature_snapshot", "creator_snapshots_backfill",
        "user_feature_snapshot", "daily_feature_refresh", "encode_creator_features", "feature_coverage_report",
        "follower_bucket_distribution", "training_set_5d", "popular_training_set",
        "follow_rate_by_follower_bucket", "affinity_lift_bins",
    ),
    model: (
        "train_follow_ranker", "train_popular_ranker", "assemble_features", "train_test_split", "min_max_scale",
        "score_training_set", "score_with_reloaded_model", "ranker_coefficients", "auc_by_day", "affinity_auc",
        "calibration_by_score_decile", "tune_reg_param",
    ),
    ranking: (
        "explode_candidates", "user_creator_affinity", "scoring_features_current", "rerank_candidates_top50",
        "rerank_score_audit", "top50_by_affinity", "rank_popular_creators", "candidate_list_profile",
        "followed_candidates", "ranked_list_audit", "feature_drift_psi", "candidate_recall_coverage",
        "recall_source_rank_share",
    ),
    graph: (
        "creator_follow_graph_snapshot", "merge_candidate_lists", "cofollow_similar_creators", "follow_retention_7d",
    ),
    history: ("creator_feature_history", "follow_features_as_of"),
    behaviour: ("user_sessions", "follow_survival_curve"),
    nightly: ("ranker_backtest", "daily_recommendations"),
    quality: (
        "ingest_actions_day", "action_quarantine_report", "dedupe_actions", "late_arrival_report",
        "repeat_impression_histogram",
    ),
    sketches: (
        "approx_distinct_reach_28d", "approx_follow_latency_quantiles", "approx_rate_quantiles",
        "approx_top_creators_by_reach",
    ),
}


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Every job function by name."""
    return dict(sorted((name, getattr(mod, name)) for mod, names in JOBS.items() for name in names))
