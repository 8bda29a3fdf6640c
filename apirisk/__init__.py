"""apirisk: anomaly detection and risk scoring for API access logs on Spark.

The library turns raw gateway request records into an access log, derives
per-request and per-entity behaviour features, flags outliers with a
distributed Isolation Forest, scores every request with explained additive
risk rules and produces the reports a security analyst reads. Every job is a
composition of DataFrame operations, so it runs the same on a laptop and on a
large cluster.
"""

__all__ = ["session", "schemas"]
