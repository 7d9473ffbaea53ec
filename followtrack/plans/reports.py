"""Read-only reports over the registry, the history and the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from followtrack.operators import activity, collector, comparisons, history, registry, sweep, trends
from followtrack.session import use_profile_semantics
from followtrack.sources.tables import Tables


def _parsed(spark: SparkSession, root: str, follow_key_fallback: bool = False):
    """The tables and the landed responses classified once per request_id."""
    use_profile_semantics(spark)
    t = Tables(spark, root)
    return t, sweep.parse_distinct(t.responses(), follow_key_fallback)


# Registry -------------------------------------------------------------------------------

def active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts a sweep collects: status exactly 'active' (case and blanks count; NULL is
    not)."""
    return history.active_accounts(Tables(spark, root).accounts())


def account_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every account, newest first (NULL created_at first, then id descending), numbered."""
    return registry.account_listing(Tables(spark, root).accounts())


def account_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Resolve requested usernames to registry ids by exact text; unmatched requests keep
    one row with NULLs, and a shared name gives a row per account."""
    t = Tables(spark, root)
    return registry.account_lookup(t.accounts(), t.delete_requests())


def registry_validation(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows that break a limit or share their exact username with another id."""
    return registry.registry_validation(Tables(spark, root).accounts())


def username_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose handles agree up to case, surrounding blanks and Unicode composition."""
    return registry.username_collisions(Tables(spark, root).accounts())


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per raw status value, and whether a sweep tracks that value."""
    return registry.status_distribution(Tables(spark, root).accounts())


# History --------------------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each account's most recent history row: greatest checked_at, NULL counting as the
    latest, ties to the higher id. NULL account_id rows form one group of their own."""
    return history.latest_snapshot(Tables(spark, root).snapshots())


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts ranked by the follower count of their latest observation: NULL
    counts first, then username and account id. No age limit; accounts without history are
    absent and orphaned history is ignored."""
    t = Tables(spark, root)
    return history.leaderboard(t.accounts(), t.snapshots())


def orphan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose non-NULL account_id matches no registry id."""
    t = Tables(spark, root)
    return history.orphan_snapshots(t.accounts(), t.snapshots())


def snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per (history row, broken rule) with a stable reason code."""
    t = Tables(spark, root)
    return history.snapshot_validation(t.accounts(), t.snapshots())


def account_profiles_all(spark: SparkSession, root: str) -> DataFrame:
    """Every registry account with its latest observed profile, or NULLs without history."""
    t = Tables(spark, root)
    return history.account_profiles_all(t.accounts(), t.snapshots())


def stale_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts whose latest observation is missing, of unknown age or older than
    ``as_of - max_age``; ``as_of`` defaults to the newest observation in the history."""
    t = Tables(spark, root)
    return history.stale_profiles(t.accounts(), t.snapshots())


def snapshot_stats_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL account_id: rows, NULL counts, first and last time, observed days and
    the follower range. One aggregate with map-side combine, so hot accounts are fine."""
    return history.snapshot_stats_per_account(Tables(spark, root).snapshots())


def snapshot_interval_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive observations of an account further apart than ``max_gap``."""
    return history.snapshot_interval_gaps(Tables(spark, root).snapshots())


def profile_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per (observation, field) whose name, biography or picture differs from the
    account's previous observation."""
    return history.profile_attribute_changes(Tables(spark, root).snapshots())


def profile_versions(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals of each run of equal (full_name, biography, profile_pic_url)."""
    return history.profile_versions(Tables(spark, root).snapshots())


def duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Groups of history rows equal in every column but id (NULL equal to NULL)."""
    return history.duplicate_snapshots(Tables(spark, root).snapshots())


def onboarding_lag(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts with a registration time: first observation at or after it, and the
    wait in hours. Observations before registration are ignored."""
    t = Tables(spark, root)
    return history.onboarding_lag(t.accounts(), t.snapshots())


# Trends ---------------------------------------------------------------------------------

def daily_follower_series(spark: SparkSession, root: str) -> DataFrame:
    """One count per account and day: the day's last point (ties to the higher id)."""
    return trends.daily_follower_series(Tables(spark, root).snapshots())


def daily_follower_change(spark: SparkSession, root: str) -> DataFrame:
    """Change between consecutive observed days of each account (gaps not filled)."""
    return trends.daily_follower_change(Tables(spark, root).snapshots())


def rolling_7d_follower_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean over an account's observed days (day - 6 to day)."""
    return trends.rolling_7d_follower_average(Tables(spark, root).snapshots())


def follower_growth_window(spark: SparkSession, root: str) -> DataFrame:
    """Growth between each account's first and last point in [start, end)."""
    return trends.follower_growth_window(Tables(spark, root).snapshots())


def top_gainers(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` active accounts with the largest growth in the window."""
    t = Tables(spark, root)
    return trends.top_gainers(t.accounts(), t.snapshots())


def top_gainers_relative(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` active accounts with the highest percentage growth (first count >= 1)."""
    t = Tables(spark, root)
    return trends.top_gainers_relative(t.accounts(), t.snapshots())


def follower_growth_slope(spark: SparkSession, root: str) -> DataFrame:
    """OLS slope of follower count on time (days) per account with two or more times."""
    return trends.follower_growth_slope(Tables(spark, root).snapshots())


def follower_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Linear-trend forecast ``horizon_days`` after each active account's last point."""
    t = Tables(spark, root)
    return trends.follower_forecast(t.accounts(), t.snapshots())


def follower_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Earliest crossing of each threshold: a point at or above it whose previous point (by
    time, then id) was below it. An account's first point never crosses."""
    return trends.follower_milestones(Tables(spark, root).snapshots())


def follower_drops(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive points where the count fell by at least ``min_drop`` of a positive
    previous count."""
    return trends.follower_drops(Tables(spark, root).snapshots())


def weekly_growth_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday-based week, the ``k`` active accounts with the largest growth in it."""
    t = Tables(spark, root)
    return trends.weekly_growth_leaderboard(t.accounts(), t.snapshots())


def daily_top10(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the ``k`` active accounts with the highest count observed that day."""
    t = Tables(spark, root)
    return trends.daily_top10(t.accounts(), t.snapshots())


def daily_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """The leaderboard as it stood at the end of every day of the history's span."""
    t = Tables(spark, root)
    return trends.daily_rank_history(t.accounts(), t.snapshots())


def follower_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Leaderboard accounts per order of magnitude of their latest count."""
    t = Tables(spark, root)
    return trends.follower_count_histogram(t.accounts(), t.snapshots())


def follower_count_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank percentiles of the leaderboard's non-NULL latest counts."""
    t = Tables(spark, root)
    return trends.follower_count_percentiles(t.accounts(), t.snapshots())


def approx_follower_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Percentiles with rank error at most n / accuracy (Greenwald-Khanna summaries)."""
    t = Tables(spark, root)
    return trends.approx_follower_percentiles(t.accounts(), t.snapshots())


def monthly_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per account and calendar month: points, low, high and closing count."""
    return trends.monthly_account_summary(Tables(spark, root).snapshots())


def follower_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days whose change lies at least ``z_min`` sample deviations from the account's mean
    day-to-day change (accounts with ``min_days`` or more changes)."""
    return trends.follower_anomalies(Tables(spark, root).snapshots())


# Responses and the collector ------------------------------------------------------------

def parse_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response, once per request_id, with its outcome and, for ok ones,
    the four profile fields."""
    _, parsed = _parsed(spark, root)
    return parsed.select(
        "request_id", "sweep_id", "username", "http_status", "outcome",
        "follower_count", "profile_pic_url", "full_name", "biography", "fetched_at",
    )


def follow_key_fallback(spark: SparkSession, root: str) -> DataFrame:
    """As parse_profiles, taking the count from another follow-related key when the usual
    key is missing, and naming the key the count came from."""
    _, parsed = _parsed(spark, root, follow_key_fallback=True)
    return parsed.select(
        "request_id", "username", "outcome", "count_key",
        "follower_count", "profile_pic_url", "full_name", "biography",
    )


def sweep_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine: non-ok (account, response) pairs plus 'no_response' per unanswered
    active account."""
    t, parsed = _parsed(spark, root)
    return sweep.sweep_rejects(t.accounts(), parsed, landed=t.responses())


def response_matching(spark: SparkSession, root: str) -> DataFrame:
    """Per active account: matched responses, ok ones, and first and last fetch time."""
    t, parsed = _parsed(spark, root)
    return sweep.response_matching(t.accounts(), parsed)


def sweep_summary(spark: SparkSession, root: str) -> DataFrame:
    """Items per outcome: matched pairs plus one 'no_response' per unanswered active
    account; ('no_active_accounts', 0) when the registry tracks nobody."""
    t, parsed = _parsed(spark, root)
    return sweep.sweep_summary(t.accounts(), parsed, landed=t.responses())


def sweep_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per logged sweep: landed responses, ok ones, active accounts with an ok response
    that sweep, the active count and the covered share."""
    t, parsed = _parsed(spark, root)
    return sweep.sweep_coverage(t.accounts(), parsed, t.sweep_runs())


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per active account with matched responses: attempts, failures since the last ok
    response (by fetched_at, then request_id), the last ok time and the last attempt."""
    t, parsed = _parsed(spark, root)
    return sweep.failure_streaks(t.accounts(), parsed)


def chronic_failures(spark: SparkSession, root: str) -> DataFrame:
    """Active accounts fetched at least ``min_attempts`` times without one ok response,
    with their most frequent outcome (ties to the alphabetically first)."""
    t, parsed = _parsed(spark, root)
    return sweep.chronic_failures(t.accounts(), parsed)


def untracked_responses(spark: SparkSession, root: str) -> DataFrame:
    """Distinct responses for names no active account has exactly: 'inactive' when a
    registry account has the name, 'case_or_blank_variant' when it matches an active name
    after trimming and lower-casing, else 'unknown'."""
    t = Tables(spark, root)
    return sweep.untracked_responses(t.accounts(), t.responses())


def body_username_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Ok responses whose profile names a different handle than the requested one."""
    _, parsed = _parsed(spark, root)
    return sweep.body_username_mismatch(parsed)


def response_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """request_ids delivered more than once, with the number of copies."""
    return collector.response_duplicates(Tables(spark, root).responses())


def late_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses fetched before their sweep started, and by how many seconds."""
    t = Tables(spark, root)
    return collector.late_responses(t.responses(), t.sweep_runs())


def duplicate_fetches_per_sweep(spark: SparkSession, root: str) -> DataFrame:
    """(sweep, username) pairs requested more than once, by distinct request_id."""
    return collector.duplicate_fetches_per_sweep(Tables(spark, root).responses())


def http_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Responses per calendar day and HTTP status; transport failures (NULL) included."""
    return collector.http_status_daily(Tables(spark, root).responses())


def sweep_run_health(spark: SparkSession, root: str) -> DataFrame:
    """Per logged sweep: duration, crash flag, landed responses and transport failures."""
    t = Tables(spark, root)
    return collector.sweep_run_health(t.sweep_runs(), t.responses())


def approx_distinct_usernames_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: exact response count and the number of distinct requested names."""
    return collector.approx_distinct_usernames_daily(Tables(spark, root).responses())


def heavy_hitter_usernames(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` most requested usernames. Counting per name is a combinable aggregate, so
    Spark's exact count is as cheap as a sketch here and its error is zero."""
    return collector.heavy_hitter_usernames(Tables(spark, root).responses())


def outcome_daily(spark: SparkSession, root: str) -> DataFrame:
    """Classified responses per calendar day and outcome: the batch counterpart of the
    hourly stream monitor, for any account, tracked or not."""
    _, parsed = _parsed(spark, root)
    return collector.outcome_daily(parsed)


def profile_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per non-NULL account_id of the history: observations, how often the display name,
    biography and picture changed (as in profile_attribute_changes), and the latest known
    time of a change (NULL when none has a time)."""
    return history.profile_change_counts(Tables(spark, root).snapshots())


# Day by day -----------------------------------------------------------------------------

def daily_total_reach(spark: SparkSession, root: str) -> DataFrame:
    """Total followers of all active accounts on every date, and where the change came from."""
    t = Tables(spark, root)
    return activity.daily_total_reach(t.accounts(), t.snapshots())


def account_activity_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Whether each active account was observed, fetched in vain or not fetched on each date."""
    t, parsed = _parsed(spark, root)
    return activity.account_activity_calendar(t.accounts(), t.snapshots(), t.responses(), parsed)


def forecast_backtest(spark: SparkSession, root: str, horizon_days: int = 7) -> DataFrame:
    """How far off the forecast would have been each day, beside keeping the last known count."""
    t = Tables(spark, root)
    return activity.forecast_backtest(t.accounts(), t.snapshots(), horizon_days)


# Side by side ---------------------------------------------------------------------------

def list_growth_report(spark: SparkSession, root: str, horizon_days: int = 14) -> DataFrame:
    """How the accounts of each submitted list grew after it was submitted."""
    use_profile_semantics(spark)
    t = Tables(spark, root)
    return comparisons.list_growth(t.accounts(), t.snapshots(), t.submissions(), horizon_days)


def peer_growth_comparison(spark: SparkSession, root: str, reach: int = 100) -> DataFrame:
    """Each active account's growth beside that of accounts of similar size."""
    t = Tables(spark, root)
    return comparisons.peer_growth(t.accounts(), t.snapshots(), reach)
