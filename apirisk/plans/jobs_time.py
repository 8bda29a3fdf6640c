"""Jobs on time behaviour, endpoints, sketches and linked accounts over the clean log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apirisk.functions.features import with_request_features
from apirisk.operators import click_paths, graph, sketches, takeover, temporal, timers, volume_shifts
from apirisk.plans import core
from apirisk.plans.staging import stage


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return core.clean_log(spark, base_dir)


def request_rate_per_minute(spark, base_dir):
    """Requests per client address per one-minute window, the basic flood signal."""
    return temporal.request_rate_per_minute(_log(spark, base_dir))


def request_rate_sliding(spark, base_dir):
    """Requests and distinct endpoints per user in five-minute windows sliding by a minute, to catch short bursts."""
    return temporal.request_rate_sliding(_log(spark, base_dir))


def failed_auth_frequency(spark, base_dir):
    """Failed logins (POST /login answered 200, 401 or 403) per address in ten-minute windows."""
    return temporal.failed_auth_frequency(_log(spark, base_dir))


def brute_force_login_sources(spark, base_dir):
    """Addresses with a ten-minute window of ten or more failed logins, with their worst window."""
    return temporal.brute_force_login_sources(temporal.failed_auth_frequency(_log(spark, base_dir)))


def inter_request_gaps(spark, base_dir):
    """Seconds since the same user's previous request, for every timed request."""
    return temporal.inter_request_gaps(_log(spark, base_dir))


def inter_request_gap_stats(spark, base_dir):
    """Per-user mean, spread, minimum and maximum of request gaps, separating scripts from people."""
    return temporal.inter_request_gap_stats(temporal.inter_request_gaps(_log(spark, base_dir)))


def endpoint_repetition(spark, base_dir):
    """Hits, share and rank of every endpoint within each user's traffic, exposing hammering of one path."""
    return temporal.endpoint_repetition(_log(spark, base_dir))


def session_duration(spark, base_dir):
    """Per session id: requests, first and last request, duration, users and endpoints."""
    return temporal.session_duration(_log(spark, base_dir))


def inactivity_sessions(spark, base_dir):
    """Each user's activity split into sessions at gaps of more than 30 minutes."""
    return temporal.inactivity_sessions(_log(spark, base_dir))


def pattern_change(spark, base_dir):
    """Daily volume per user against that user's previous week, as a z-score."""
    return temporal.pattern_change(_log(spark, base_dir))


def traffic_trend(spark, base_dir):
    """Daily volume with day-on-day change, seven-day moving average, users and failures."""
    return temporal.traffic_trend(_log(spark, base_dir))


def hourly_traffic_heatmap(spark, base_dir):
    """Requests, failures and users by weekday and hour of day."""
    return temporal.hourly_traffic_heatmap(with_request_features(_log(spark, base_dir)))


def endpoint_latency_profile(spark, base_dir):
    """Per endpoint: volume, failures and exact latency percentiles, to tell slow paths from slow abuse."""
    return temporal.endpoint_latency_profile(stage(_log(spark, base_dir), "log"))


def sensitive_endpoint_probes(spark, base_dir):
    """Addresses that touch sensitive paths, with failed probes and distinct paths tried."""
    return temporal.sensitive_endpoint_probes(_log(spark, base_dir))


def approx_latency_percentiles(spark, base_dir):
    """Approximate latency percentiles in one pass, for logs too large to sort."""
    return sketches.approx_latency_percentiles(_log(spark, base_dir))


def approx_unique_endpoints_per_user(spark, base_dir):
    """Approximate distinct endpoints per user with bounded memory (HyperLogLog++)."""
    return sketches.approx_distinct_per_key(_log(spark, base_dir), "Username", "Endpoint",
                                            "unique_endpoints_est")


def approx_distinct_users_per_ip(spark, base_dir):
    """Approximate distinct users behind each address, to find shared or abused addresses."""
    return sketches.approx_distinct_per_key(_log(spark, base_dir), "Client_IP", "Username",
                                            "users_est")


def heavy_hitter_clients(spark, base_dir):
    """Client addresses sending at least one percent of all requests."""
    return sketches.heavy_hitter_clients(_log(spark, base_dir))


def linked_accounts_by_ip(spark, base_dir):
    """Accounts linked through shared sessions or small addresses, as connected clusters."""
    return graph.linked_accounts(stage(_log(spark, base_dir), "log"))


def user_agent_profile(spark, base_dir):
    """Requests, users, addresses, failures and sensitive-path hits per User-Agent text."""
    return temporal.user_agent_profile(_log(spark, base_dir))


def login_takeover_suspects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that may have been taken over: successful logins after failed ones, and where these came from."""
    return takeover.takeover_suspects(core.clean_log(spark, base_dir))


def unusual_click_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """How rare each session's steps from page to page are, to find probing that no list of paths names."""
    return click_paths.unusual_paths(core.clean_log(spark, base_dir))


def user_volume_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of steady daily volume per user: a new one starts where the usual level changed for good."""
    return volume_shifts.steady_periods(core.clean_log(spark, base_dir))


def timer_driven_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients whose requests follow a timer, whatever its period and despite jitter and missed beats."""
    return timers.timer_driven_clients(core.clean_log(spark, base_dir))
