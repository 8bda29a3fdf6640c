"""The additive risk rules, as data, and their translation into one projection.

Eight rules add points to a request. Within a rule the first matching tier
wins. The reasons of the tiers that fire are listed in rule order and the
first four are shown. Rules read these columns: Anomaly_Label, user_anomalies,
user_requests, Endpoint, HTTP_Status, Response_Time_ms, p90, p95,
Failure_Rate_Per_User, Requests_Per_IP, Requests_Per_Session and
Unique_Endpoints_Per_User.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Substrings of a lower-cased endpoint that mark it as sensitive.
SENSITIVE_ENDPOINT_TOKENS = (
    "/admin", "/.git", "/backup", "/secrets", "/wp-admin", "/debug", "/config",
    "/env", "/phpmyadmin", "/cgi-bin", "/shell", "/setup", "/manager", "/db",
)

# Client-side failure statuses that earn points (429 deliberately does not).
CLIENT_FAILURE_STATUSES = (400, 401, 403, 404, 405)

NO_SIGNAL_REASON = "No strong suspicious signals"
MAX_REASONS = 4

# Risk categories from lowest to highest, with the lowest score of each.
CATEGORIES = (("Low Risk", 0), ("Medium Risk", 35), ("High Risk", 65), ("Critical Risk", 85))
HIGH_RISK_THRESHOLD = 65


@dataclass(frozen=True)
class Tier:
    rule: int
    tier: str
    points: int
    condition: Callable[[], Column]
    reason: Callable[[], Column]


def _c(name: str) -> Column:
    return F.col(name)


def is_sensitive_endpoint(endpoint: Column) -> Column:
    """True when the lower-cased endpoint contains any sensitive token."""
    low = F.lower(endpoint)
    cond = F.lit(False)
    for token in SENSITIVE_ENDPOINT_TOKENS:
        cond = cond | low.contains(token)
    return F.coalesce(cond, F.lit(False))


def _text(s: str) -> Callable[[], Column]:
    return lambda: F.lit(s)


# Tier, points and reason text of every rule, in rule order.
TIERS: tuple[Tier, ...] = (
    Tier(1, "1", 40, lambda: _c("Anomaly_Label") == -1,
         _text("Isolation Forest flagged this request as anomalous")),
    Tier(2, "2a", 20, lambda: _c("user_anomalies") >= 3,
         _text("Multiple anomalous requests from this user")),
    Tier(2, "2b", 12, lambda: _c("user_anomalies") == 2,
         _text("Repeated suspicious activity from this user")),
    Tier(2, "2c", 6, lambda: _c("user_anomalies") == 1,
         _text("One suspicious request was linked to this user")),
    Tier(3, "3", 20, lambda: is_sensitive_endpoint(_c("Endpoint")),
         lambda: F.concat(F.lit("Accessed sensitive endpoint "), _c("Endpoint"))),
    Tier(4, "4a", 10, lambda: _c("HTTP_Status").isin(*CLIENT_FAILURE_STATUSES),
         _text("Received a client-side failure status")),
    Tier(4, "4b", 15, lambda: _c("HTTP_Status").between(500, 599),
         _text("Received a server-side failure status")),
    Tier(5, "5a", 10, lambda: _c("user_requests") >= 80,
         _text("High request volume from this user")),
    Tier(5, "5b", 6, lambda: _c("user_requests") >= 40,
         _text("Elevated request volume from this user")),
    Tier(6, "6a", 10, lambda: _c("Response_Time_ms") >= _c("p95"),
         _text("Response time was unusually high")),
    Tier(6, "6b", 5, lambda: _c("Response_Time_ms") >= _c("p90"),
         _text("Response time was above normal range")),
    Tier(7, "7a", 10, lambda: _c("Failure_Rate_Per_User") >= 50,
         _text("User has a high failure rate")),
    Tier(7, "7b", 6, lambda: _c("Failure_Rate_Per_User") >= 25,
         _text("User is showing elevated failure behavior")),
    Tier(8, "8", 8, lambda: (_c("Requests_Per_IP") >= 100) | (_c("Requests_Per_Session") >= 40)
         | (_c("Unique_Endpoints_Per_User") >= 20),
         _text("Suspicious request pattern detected")),
)


def _rules() -> list[list[Tier]]:
    grouped: dict[int, list[Tier]] = {}
    for t in TIERS:
        grouped.setdefault(t.rule, []).append(t)
    return [grouped[k] for k in sorted(grouped)]


def _first_match(tiers: list[Tier], value: Callable[[Tier], Column]) -> Column:
    expr = None
    for t in tiers:
        cond = F.coalesce(t.condition(), F.lit(False))
        expr = F.when(cond, value(t)) if expr is None else expr.when(cond, value(t))
    return expr


def rule_points() -> list[Column]:
    """Points of each rule (0 when no tier matches)."""
    return [F.coalesce(_first_match(r, lambda t: F.lit(t.points)), F.lit(0)) for r in _rules()]


def rule_reasons() -> list[Column]:
    """Reason of each rule's matching tier, null when none matches."""
    return [_first_match(r, lambda t: t.reason()) for r in _rules()]


def rule_tiers() -> Column:
    """The ids of the tiers that fire, in rule order."""
    return F.array_compact(F.array(*[_first_match(r, lambda t: F.lit(t.tier)) for r in _rules()]))


def risk_category(score: Column) -> Column:
    """Category of a score: >=85 Critical, >=65 High, >=35 Medium, else Low."""
    expr = None
    for name, low in reversed(CATEGORIES[1:]):
        expr = F.when(score >= low, F.lit(name)) if expr is None else expr.when(score >= low, F.lit(name))
    return expr.otherwise(F.lit(CATEGORIES[0][0]))


def apply_rules(df: DataFrame) -> DataFrame:
    """Add Risk_Score, Risk_Category and Detection_Reason in one projection."""
    total = None
    for p in rule_points():
        total = p if total is None else total + p
    score = F.least(F.lit(100), F.greatest(F.lit(0), total)).cast("int")
    reasons = F.array_compact(F.array(*rule_reasons()))
    reason = F.when(F.size(reasons) > 0,
                    F.array_join(F.slice(reasons, 1, MAX_REASONS), "; ")).otherwise(NO_SIGNAL_REASON)
    return (df.withColumn("Risk_Score", score)
              .withColumn("Risk_Category", risk_category(F.col("Risk_Score")))
              .withColumn("Detection_Reason", reason))
