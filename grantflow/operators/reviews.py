"""Access reviews: why an account gets in, who uses what, and what looks unusual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.operators.history import judged_requests
from grantflow.operators.requests import deal_requests
from grantflow.operators.rules import (
    LOGIN_RULE,
    collection_distances,
    configured_logins,
    direct_logins,
    rule_properties,
)
from grantflow.sources.tables import Snapshot


def explain_access(snap: Snapshot) -> DataFrame:
    """For each login rule that a property gives an account: the nearest collection through
    which the account belongs to the property's, and whether no other property gives the
    same rule, so that removing this one ends the access.

    Each account's way into a collection is found once, however many properties name it.
    """
    properties = configured_logins(snap)
    ways = (
        collection_distances(snap)
        .join(properties.select("account_collection_id").distinct(), "account_collection_id", "left_semi")
        .join(direct_logins(snap), "reached_id")
        .groupBy("account_collection_id", "login")
        .agg(F.min(F.struct("depth", F.col("reached_id").alias("member_collection_id"))).alias("way"))
    )
    rule = ["service_id", "service_endpoint_uri", "login", "translated_login"]
    return (
        properties.join(ways, "account_collection_id")
        .withColumn("translated_login", F.concat(F.coalesce("prefix", F.lit("")), "login"))
        # A rule comes from as many rows as properties give it to this one account.
        .withColumn("only_reason", F.count("*").over(Window.partitionBy(*rule)) == 1)
        .select(
            "property_id", "login", "service_id", "service_endpoint_uri", "translated_login",
            F.col("way.depth").alias("depth"), "way.member_collection_id", "only_reason",
        )
    )


def department_usage(snap: Snapshot) -> DataFrame:
    """Requests and callers for each department and endpoint; requests of no department are
    under a NULL one.

    The log is first counted by caller and endpoint, so requests themselves are never joined.
    Callers of the same departments are then counted together, so a caller who stands for many
    accounts, and so for most departments, isn't spread out over all of them in one task.
    """
    log = deal_requests(snap, "username", "audience")
    calls = log.distinct().groupBy("username", "audience").agg(F.count("*").alias("requests"))
    departments = snap.collection_members.where("account_collection_type = 'department'").select("account_collection_id")
    accounts = (
        collection_distances(snap).join(departments.distinct(), "account_collection_id", "left_semi")
        .join(direct_logins(snap), "reached_id").select("account_collection_id", "login")
    )
    names = snap.authentication_rules.select("login", F.col("translated_login").alias("username")).distinct()
    belongs = (
        accounts.join(names, "login")
        .groupBy("username").agg(F.sort_array(F.collect_set("account_collection_id")).alias("departments"))
    )
    return (
        calls.join(belongs, "username", "left")
        .groupBy("departments", "audience")
        .agg(F.sum("requests").alias("requests"), F.count("username").alias("callers"))
        .select(F.explode_outer("departments").alias("account_collection_id"), "audience", "requests", "callers")
        .groupBy("account_collection_id", "audience")
        .agg(F.sum("requests").alias("requests"), F.sum("callers").alias("callers"))
    )


def peer_access_review(snap: Snapshot) -> DataFrame:
    """For each account and service it may use: how many accounts share a team with it, and
    how many of these may use the service too.

    Accounts in the same teams have the same peers, so they are counted together: combinations
    of teams meet each other, accounts never do.
    """
    access = snap.authentication_rules.where("service_id is not null and login is not null").select("service_id", "login").distinct()
    teams = (
        snap.collection_members.where("account_collection_type = 'team' and login is not null")
        .groupBy("login").agg(F.sort_array(F.collect_set("account_collection_id")).alias("teams"))
    )
    members = teams.groupBy("teams").agg(F.count("*").alias("members"))
    placed = access.join(teams, "login", "left").checkpoint()
    users = placed.where("teams is not null").groupBy("teams", "service_id").agg(F.count("*").alias("users"))
    one = members.select("teams", F.explode("teams").alias("team"))
    other = one.select(F.col("teams").alias("others"), "team")
    meets = one.join(other, "team").select("teams", "others").distinct().checkpoint()
    peers = (
        meets.join(members.withColumnRenamed("teams", "others"), "others")
        .groupBy("teams").agg(F.sum("members").alias("members"))
    )
    with_access = (
        meets.join(users.withColumnRenamed("teams", "others"), "others")
        .groupBy("teams", "service_id").agg(F.sum("users").alias("users"))
    )
    return (
        placed.join(peers, "teams", "left").join(with_access, ["teams", "service_id"], "left")
        .select(
            "service_id", "login",
            (F.coalesce("members", F.lit(1)) - 1).alias("peers"),  # all but the account itself
            (F.coalesce("users", F.lit(1)) - 1).alias("peers_with_access"),
        )
    )


def revocation_lag(snap: Snapshot) -> DataFrame:
    """Calls made after their caller's access had ended, and how many of them came when every
    token issued before the end had expired."""
    lifetimes = (
        rule_properties(snap).where(F.col("property_name") == LOGIN_RULE)
        .join(snap.small(snap.service_endpoints, "service_endpoints"), "service_version_collection_id")
        .groupBy(F.col("service_endpoint_uri").alias("audience")).agg(F.max("max_token_lifetime").alias("max_token_lifetime"))
    )
    late = judged_requests(snap).where("not allowed and ended_ts is not null")
    seconds = F.floor((F.unix_micros("ts") - F.unix_micros("ended_ts")) / 1_000_000)
    return (
        late.join(snap.small(lifetimes, "service_endpoints"), "audience", "left")
        .groupBy("username", "audience", "ended_ts")
        .agg(
            F.count("*").alias("requests"),
            F.max("ts").alias("last_ts"),
            F.max("max_token_lifetime").alias("max_token_lifetime"),
            F.count_if(seconds >= F.col("max_token_lifetime")).alias("unexplained"),
        )
        .withColumn("unexplained", F.when(F.col("max_token_lifetime").isNotNull(), F.col("unexplained")))
    )
