"""Linked accounts: connected components of accounts that share a session or
a small client address.

Accounts and the groups they appear in form a bipartite graph. Its
components are the clusters, so a large group costs one link per member, never
the pairs of its members, and chains of any length are followed to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.operators.components import component_roots

MAX_ACCOUNTS_PER_ADDRESS = 10
EXCLUDED_ACCOUNTS = ("anonymous",)


def account_memberships(log: DataFrame, max_per_ip: int = MAX_ACCOUNTS_PER_ADDRESS) -> DataFrame:
    """(account, group) pairs: every session, and every address with few accounts."""
    accounts = log.filter(F.col("Username").isNotNull()
                          & ~F.col("Username").isin(*EXCLUDED_ACCOUNTS))
    sessions = (accounts.filter(F.col("Session_ID").isNotNull())
                .select(F.col("Username").alias("account"),
                        F.concat(F.lit("s:"), F.col("Session_ID")).alias("grp")).distinct())
    ip_rows = (accounts.filter(F.col("Client_IP").isNotNull())
               .select(F.col("Username").alias("account"), F.col("Client_IP")).distinct())
    small_ips = (ip_rows.groupBy("Client_IP").agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") <= max_per_ip).select("Client_IP"))
    ips = (ip_rows.join(small_ips, "Client_IP")
           .select("account", F.concat(F.lit("i:"), F.col("Client_IP")).alias("grp")))
    return sessions.unionByName(ips)


def connected_accounts(accounts: DataFrame, memberships: DataFrame) -> DataFrame:
    """(account, label): the least account name in its component."""
    node = lambda kind, name: F.concat(F.lit(kind), F.col(name))
    roots = component_roots(memberships.select(node("a:", "account").alias("a"), node("g:", "grp").alias("b")))
    named = roots.filter(F.col("id").startswith("a:")).select(F.expr("substring(id, 3)").alias("account"), "root")
    least = named.groupBy("root").agg(F.min("account").alias("label"))
    labels = named.join(least, "root").select("account", "label")
    return (accounts.join(labels, "account", "left")
            .select("account", F.coalesce("label", "account").alias("label")))


def linked_accounts(log: DataFrame) -> DataFrame:
    members = account_memberships(log)
    accounts = (log.filter(F.col("Username").isNotNull()
                           & ~F.col("Username").isin(*EXCLUDED_ACCOUNTS))
                .select(F.col("Username").alias("account")).distinct())
    labels = connected_accounts(accounts, members)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("account").alias("Username"), F.col("label").alias("cluster_id"),
                    "cluster_size"))
