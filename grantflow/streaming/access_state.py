"""Change sets that cost what a micro-batch touches, not what the tables hold.

Every change of a sync concerns one user: it creates or drops the user's role, or grants or
revokes one of a service's two roles. What decides it is that user's rules, role and grants,
and a few facts about the service: whether anyone is entitled to it, whether one of its
entitlements has no name, and whether its own roles exist. So after a sync a new one can
only find changes for

* users named by the rules that changed, or by the changes of the sync before;
* all users of a service for which one of those facts turned.

The state keeps all rows by user, in buckets, and the facts by service. A batch reads the
buckets of its users, computes their changes with the operators of the full sync, and writes
these buckets anew under its own id; earlier versions stay, so a replayed batch starts from
the same rows. Two rare events reach beyond buckets and call for a full sync, which also
writes all buckets anew: a user who is a service's own role changed, or unnamed entitlements
appeared anywhere or disappeared everywhere (they decide whether any role may be dropped).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.catalog import grants_of_user_roles, grants_to_assumable_roles
from grantflow.operators.desired import AUTHORIZED_COLUMNS, authorized_users, service_role_names
from grantflow.operators.drift import missing_users, unauthorized_users, unused_mapped_users
from grantflow.operators.history import RULE_KEY
from grantflow.operators.sync import SyncInputs, sync_change_set
from grantflow.sources.tables import Snapshot

BUCKETS = 128
ROW_SCHEMA = (
    "kind string, username string, service_id bigint, service_endpoint_uri string, login string, role string"
)
RULES = ("login", "impersonation", "device")
FACTS_SCHEMA = "service_id bigint, entitlements bigint, unnamed bigint"


def bucket_of(name: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(name), F.lit(BUCKETS)).cast("int")


def _rows(df: DataFrame, kind: str, username: str, login: str | None = None, role: str | None = None) -> DataFrame:
    rule = kind in RULES
    return df.select(
        F.lit(kind).alias("kind"),
        F.col(username).alias("username"),
        (F.col("service_id") if rule else F.lit(None).cast("bigint")).alias("service_id"),
        (F.col("service_endpoint_uri") if rule else F.lit(None).cast("string")).alias("service_endpoint_uri"),
        (F.col(login) if login else F.lit(None).cast("string")).alias("login"),
        (F.col(role) if role else F.lit(None).cast("string")).alias("role"),
    )


def access_rows(snap: Snapshot) -> DataFrame:
    """All that a sync knows about users: their rules, roles and grants of service roles."""
    services = service_role_names(snap)
    return reduce(DataFrame.unionByName, [
        _rows(snap.authentication_rules, "login", "translated_login", "login"),
        _rows(snap.impersonation_rules, "impersonation", "translated_actas", "actas"),
        _rows(snap.device_rules, "device", "device_role"),
        _rows(snap.db_roles, "role", "rolname"),
        _rows(grants_of_user_roles(snap, services), "user_grant", "assumable_username", role="service_user_role"),
        _rows(grants_to_assumable_roles(snap, services), "assumable_grant", "assumable_username", role="service_assumable_role"),
    ]).distinct()


def _updated_rules(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows with each rule of ``updates(rule, op)`` present or absent as its op says."""
    rules = _rows(updates.where("op = 'add'"), "login", "translated_login", "login")
    changed = updates.select(*[F.col(k).alias(f"_{k}") for k in RULE_KEY])
    same = reduce(lambda a, b: a & b, [
        F.col(column).eqNullSafe(F.col(f"_{key}"))
        for column, key in zip(("service_id", "service_endpoint_uri", "login", "username"), RULE_KEY)
    ])
    return rows.join(changed, (F.col("kind") == "login") & same, "left_anti").unionByName(rules)


def _after_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows after a change set: roles and grants added and removed in order of step."""
    step, columns = F.col("step"), rows.columns
    turns = changes.select(
        F.when(step.isin(1, 6), "role").when(step.isin(2, 5), "user_grant").otherwise("assumable_grant").alias("kind"),
        F.when(step.isin(2, 5), F.col("grantee")).otherwise(F.col("target")).alias("username"),
        F.when(step.isin(2, 5), F.col("target")).when(step.isin(3, 4), F.col("grantee")).alias("role"),
        step.alias("turn"),
    )
    catalog = (
        rows.where(~F.col("kind").isin(*RULES)).select("kind", "username", "role", F.lit(0).alias("turn"))
        .unionByName(turns).groupBy("kind", "username", "role").agg(F.max("turn").alias("turn")).where("turn < 4")
    )
    dropped = changes.where(step == 6).select(F.col("target").alias("username"))
    kept = catalog.drop("turn").join(dropped, "username", "left_anti")
    return rows.where(F.col("kind").isin(*RULES)).unionByName(kept, allowMissingColumns=True).select(columns)


def _facts(rows: DataFrame) -> DataFrame:
    """Entitlements of each service, and those without a name."""
    return rows.where(F.col("kind").isin(*RULES)).groupBy("service_id").agg(
        F.count("*").alias("entitlements"), F.count_if(F.col("username").isNull()).alias("unnamed")
    )


def users_change_set(snap: Snapshot, rows: DataFrame, facts: DataFrame) -> DataFrame:
    """The full sync's changes for the users whose ``rows`` are given.

    ``snap`` supplies services, patterns and the services' own roles (``db_roles``).
    """
    def of(kind: str, **names: str) -> DataFrame:
        return rows.where(F.col("kind") == kind).select(*[F.col(c).alias(name) for name, c in names.items()])

    rule = {"service_id": "service_id", "service_endpoint_uri": "service_endpoint_uri"}
    roles = of("role", rolname="username")
    users = snap.replace(
        authentication_rules=of("login", **rule, login="login", translated_login="username"),
        impersonation_rules=of("impersonation", **rule, actas="login", translated_actas="username"),
        device_rules=of("device", **rule, device_role="username"),
        db_roles=roles.unionByName(snap.db_roles.select("rolname")).distinct(),
    )
    services = service_role_names(snap).join(facts.where("entitlements > 0"), "service_id")
    authorized = authorized_users(users).checkpoint()
    user_grants = of("user_grant", assumable_username="username", service_user_role="role").join(
        snap.small(services.select("service_user_role").distinct()), "service_user_role"
    )
    assumable_grants = of("assumable_grant", assumable_username="username", service_assumable_role="role").join(
        snap.small(services.select("service_assumable_role").distinct()), "service_assumable_role"
    )
    unnamed = services.where("unnamed > 0").select(
        "service_id", "service_name", "service_user_role", "service_assumable_role"
    )
    entitled = authorized.unionByName(unnamed, allowMissingColumns=True).select(*AUTHORIZED_COLUMNS)
    return sync_change_set(users, SyncInputs(
        authorized=authorized,
        missing=missing_users(users, authorized, user_grants, assumable_grants),
        unauthorized=unauthorized_users(users, entitled, user_grants, assumable_grants),
        unused=unused_mapped_users(users.replace(db_roles=roles), entitled),
    ))


class AccessState:
    """Versions of the access rows and service facts, one for each batch, under a folder."""

    def __init__(self, snap: Snapshot, root: str):
        self.snap, self.spark, self.root = snap, snap.spark, root

    def _read(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{part}")

    def rows_before(self, batch_id: int, buckets: list[int] | None = None) -> DataFrame:
        """The rows of some buckets, or of all, as batches before this one left them."""
        written = self._read("buckets", "bucket int, batch_id bigint").where(F.col("batch_id") < batch_id)
        versions: dict[int, list[int]] = {}
        for bucket, version in written.groupBy("bucket").agg(F.max("batch_id")).collect():  # at most BUCKETS rows
            if buckets is None or bucket in buckets:
                versions.setdefault(version, []).append(bucket)
        wanted = [(F.col("batch_id") == v) & F.col("bucket").isin(found) for v, found in versions.items()]
        rows = self._read("rows", ROW_SCHEMA + ", batch_id bigint, bucket int")
        return rows.where(reduce(lambda a, b: a | b, wanted, F.lit(False))).drop("batch_id", "bucket")

    def facts_after(self, batch_id: int) -> DataFrame:
        return self._read("facts", FACTS_SCHEMA + ", batch_id bigint").where(F.col("batch_id") == batch_id).drop("batch_id")

    def write(self, rows: DataFrame, facts: DataFrame, buckets: list[int], batch_id: int) -> None:
        """Store the rows of the given buckets, and all facts, as they are after a batch."""
        (
            rows.withColumn("bucket", bucket_of(F.col("username"))).repartition("bucket")
            .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/rows/batch_id={batch_id}")
        )
        facts.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/facts/batch_id={batch_id}")
        self.spark.createDataFrame([(b,) for b in buckets], "bucket int").coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/buckets/batch_id={batch_id}"
        )

    def start(self, snap: Snapshot, changes: DataFrame, batch_id: int) -> None:
        """Store all buckets after a full sync of ``snap`` and its changes."""
        rows = access_rows(snap)
        self.write(_after_changes(rows, changes), self._known(_facts(rows)), list(range(BUCKETS)), batch_id)

    def _known(self, facts: DataFrame) -> DataFrame:
        return facts.join(self.snap.small(self.snap.services.select("service_id")), "service_id", "left_semi")

    def reaches_beyond(self, changes: DataFrame) -> bool:
        """Whether a change set changed a user who is a service's own role."""
        services = service_role_names(self.snap)
        own = services.select(F.explode(F.array("service_user_role", "service_assumable_role")).alias("name")).distinct()
        user = F.when(F.col("step").isin(2, 5), F.col("grantee")).otherwise(F.col("target"))
        return not changes.select(user.alias("name")).join(self.snap.small(own), "name", "left_semi").isEmpty()

    def advance(self, own_roles: DataFrame, updates: DataFrame, last_changes: DataFrame, batch_id: int) -> Touched | None:
        """What a batch of rule ``updates`` touches; None when only a full sync will do."""
        names = (
            updates.select(F.col("translated_login").alias("name"))
            .unionByName(last_changes.select(F.explode(F.array("target", "grantee")).alias("name")))
            .distinct().checkpoint()
        )
        buckets = self._buckets(names)
        before = self.rows_before(batch_id, buckets)
        rows = _updated_rules(before, updates).distinct().checkpoint()
        was = self.facts_after(batch_id - 1)
        moved = _facts(before).select("service_id", -F.col("entitlements"), -F.col("unnamed"))
        facts = (
            was.union(self._known(_facts(rows))).union(self._known(moved.toDF(*was.columns)))
            .groupBy("service_id").agg(F.sum("entitlements").alias("entitlements"), F.sum("unnamed").alias("unnamed"))
            .checkpoint()
        )
        unnamed = [f.agg(F.coalesce(F.sum("unnamed"), F.lit(0)) > 0).first()[0] for f in (was, facts)]
        if unnamed[0] != unnamed[1]:
            return None
        turned = facts.alias("f").join(was.alias("w"), "service_id", "left").where(
            ((F.col("f.entitlements") > 0) != (F.coalesce("w.entitlements", F.lit(0)) > 0))
            | ((F.col("f.unnamed") > 0) != (F.coalesce("w.unnamed", F.lit(0)) > 0))
        ).select("service_id")
        if not turned.isEmpty():
            names = names.union(self._users_of(turned, batch_id)).distinct().checkpoint()
            more = [b for b in self._buckets(names) if b not in buckets]
            rows, buckets = rows.unionByName(self.rows_before(batch_id, more)), buckets + more
        return Touched(self, self.snap.replace(db_roles=own_roles), names, rows, facts, buckets)

    def _buckets(self, names: DataFrame) -> list[int]:
        return [r[0] for r in names.select(bucket_of(F.col("name"))).distinct().collect()]  # at most BUCKETS rows

    def _users_of(self, services: DataFrame, batch_id: int) -> DataFrame:
        """Users with a rule for one of the services or a grant of its roles."""
        rows, small = self.rows_before(batch_id), self.snap.small
        roles = service_role_names(self.snap).join(services, "service_id", "left_semi")
        own = roles.select(F.explode(F.array("service_user_role", "service_assumable_role")).alias("role")).distinct()
        return rows.join(small(services), "service_id", "left_semi").select("username").union(
            rows.join(small(own), "role", "left_semi").select("username")
        )


class Touched:
    """The users, rows and buckets that a batch touches, and the facts after it."""

    def __init__(self, state: AccessState, snap: Snapshot, names: DataFrame, rows: DataFrame, facts: DataFrame, buckets: list[int]):
        self.state, self.snap, self.names, self.rows, self.facts, self.buckets = state, snap, names, rows, facts, buckets

    def change_set(self) -> DataFrame:
        mine = self.rows.join(self.names, F.col("username").eqNullSafe(F.col("name")), "left_semi")
        return users_change_set(self.snap, mine.checkpoint(), self.facts)

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.state.write(_after_changes(self.rows, changes), self.facts, self.buckets, batch_id)
