"""Users, accounts, sessions and the access-event log as data.

Login attempts, session requests and logouts are folded into account and
session state with aggregations; identities are matched with equi-joins on
normalised keys; duplicate identities are grouped by connected components
computed with iterative label propagation over a user-to-key graph, so no
group of users sharing a key is ever expanded into all its pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.functions.text import first_forwarded_address, normalized_username
from geoledger.operators.positions import number_rows
from geoledger.session import new_run_dir, shared_dir
from geoledger.sources.tables import Tables

# Application roles, lowest to highest rank.
APP_ROLES = ["FieldUser", "Maintenance", "Supervisor", "Administrator", "SuperUser"]
SESSION_DAYS = 30
ATTEMPTS = ("login_failed", "login_succeeded")


def user_profiles(users: DataFrame) -> DataFrame:
    role = F.when(F.col("app_role").isin(*APP_ROLES), F.col("app_role")).otherwise(F.lit(APP_ROLES[0]))
    ranks = F.array(*[F.lit(r) for r in APP_ROLES])
    return users.select(
        "id", "employee_code", "login_username", "full_name", "initials", "role_title",
        role.alias("app_role"), (F.array_position(ranks, role) - 1).cast("int").alias("role_rank"),
        "division", "region", "email", "phone", "is_active")


def unique_events(events: DataFrame) -> DataFrame:
    """Events with each id once (a repeated id is a re-delivered copy)."""
    return events.dropDuplicates(["id"])


def audit_rows(events: DataFrame) -> DataFrame:
    """Captured events with the audit defaults applied."""
    typed = events.where(F.col("event_type").isNotNull() & (F.trim("event_type") != ""))
    return unique_events(typed).select(
        "id", "event_type", "account_id", "user_id", "session_id",
        F.coalesce(F.lower(F.trim("login_identifier")), F.lit("")).alias("login_identifier"),
        first_forwarded_address("ip_address").alias("ip_address"),
        "user_agent",
        F.coalesce(F.col("metadata"), F.lit("{}")).alias("metadata"),
        "created_at")


def audit_log_append(events: DataFrame, audit: DataFrame | None) -> DataFrame:
    """Audit rows not yet in ``audit`` (by id); appending them is idempotent."""
    rows = audit_rows(events)
    if audit is None:
        return rows
    return rows.join(audit.select("id"), "id", "left_anti")


def active_accounts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts whose account and user are both active, with the user's login names."""
    u = users.where(F.col("is_active")).select(
        F.col("id").alias("user_id"), "login_username")
    return accounts.where(F.col("is_active")).select(
        F.col("id").alias("account_id"), "user_id", "login_email").join(u, "user_id")


def resolve_login_identity(events: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """For each login attempt, the active account its identifier names, if any."""
    attempts = unique_events(events).where(F.col("event_type").isin(*ATTEMPTS)).select(
        "id", F.coalesce(F.trim("login_identifier"), F.lit("")).alias("s"))
    idents = attempts.select("s").distinct()
    cands = active_accounts(accounts, users)
    by_name = idents.join(
        cands.select("account_id", "user_id", F.lower("login_username").alias("_k")),
        normalized_username(F.col("s")) == F.col("_k"))
    by_mail = idents.join(
        cands.select("account_id", "user_id", F.lower("login_email").alias("_k")),
        F.lower(F.col("s")) == F.col("_k"))
    matched = by_name.select("s", "account_id", "user_id").unionByName(
        by_mail.select("s", "account_id", "user_id"))
    winner = matched.groupBy("s").agg(
        F.min_by(F.struct("account_id", "user_id"), F.col("account_id")).alias("w"))
    return attempts.join(winner, "s", "left").select(
        "id", F.col("w.account_id").alias("account_id"), F.col("w.user_id").alias("user_id"))


def session_starts(events: DataFrame) -> DataFrame:
    """Per session: start (earliest successful login), its account and user, revocation, last event.

    Only minima and maxima are taken, which repeated events cannot change.
    """
    et = F.col("event_type")
    start = F.struct("created_at", "id", "account_id", "user_id")
    sessions = events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min(F.when(et == "login_succeeded", start)).alias("s"),
        F.min(F.when(et == "logout", F.col("created_at"))).alias("revoked_at"),
        F.max("created_at").alias("last"))
    return sessions.where(F.col("s").isNotNull()).select(
        "session_id", F.col("s.created_at").alias("started_at"), F.col("s.account_id").alias("account_id"),
        F.col("s.user_id").alias("start_user_id"), "revoked_at", "last")


def active_sessions(events: DataFrame, accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Each session request, with its user when the session is live at that moment."""
    requests = unique_events(events).where(F.col("event_type") == "session_seen").select(
        "id", "session_id", F.col("created_at").alias("t"))
    live = active_accounts(accounts, users).select("account_id", F.col("user_id").alias("_uid"))
    sessions = session_starts(events).join(live, "account_id", "left")
    j = requests.join(sessions, "session_id", "left")
    expiry = F.col("started_at") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")
    active = (
        F.col("started_at").isNotNull() & (F.col("started_at") <= F.col("t")) & (F.col("t") < expiry)
        & (F.col("revoked_at").isNull() | (F.col("revoked_at") > F.col("t")))
        & F.col("_uid").isNotNull()
    )
    return j.select(
        "id", "session_id", active.alias("active"),
        F.when(active, F.col("account_id")).alias("account_id"),
        F.when(active, F.col("_uid")).alias("user_id"))


STATE_COLUMNS = ["kind", "subject", "last_login_at", "failed_count", "last_failed_at",
                 "started_at", "expires_at", "last_seen_at", "revoked_at"]


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def account_state(events: DataFrame) -> DataFrame:
    """Last login of each account and its failures since; only counted failures need unique ids."""
    ev = events.where(F.col("account_id").isNotNull())
    accounts = ev.groupBy("account_id").agg(
        F.max(F.when(F.col("event_type") == "login_succeeded", F.struct("created_at", "id"))).alias("ok"))
    fails = unique_events(
        ev.where(F.col("event_type") == "login_failed").select("account_id", "created_at", "id"))
    f = fails.join(accounts, "account_id")
    after = F.col("ok").isNull() | (F.struct("created_at", "id") > F.col("ok"))
    fc = f.where(after).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("failed_count"), F.max("created_at").alias("last_failed_at"))
    j = accounts.join(fc, "account_id", "left")
    ts = events.schema["created_at"].dataType.simpleString()
    return j.select(
        F.lit("account").alias("kind"), F.col("account_id").alias("subject"),
        F.col("ok.created_at").alias("last_login_at"),
        F.coalesce("failed_count", F.lit(0)).cast("bigint").alias("failed_count"),
        "last_failed_at",
        _null(ts).alias("started_at"), _null(ts).alias("expires_at"),
        _null(ts).alias("last_seen_at"), _null(ts).alias("revoked_at"))


def session_state(events: DataFrame) -> DataFrame:
    ev = events.where(F.col("session_id").isNotNull())
    agg = ev.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == "login_succeeded", F.col("created_at"))).alias("started_at"),
        F.max("created_at").alias("last_seen_at"),
        F.min(F.when(F.col("event_type") == "logout", F.col("created_at"))).alias("revoked_at"))
    ts = events.schema["created_at"].dataType.simpleString()
    return agg.select(
        F.lit("session").alias("kind"), F.col("session_id").alias("subject"),
        _null(ts).alias("last_login_at"), _null("bigint").alias("failed_count"), _null(ts).alias("last_failed_at"),
        "started_at", (F.col("started_at") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")).alias("expires_at"),
        "last_seen_at", "revoked_at")


def access_state(events: DataFrame) -> DataFrame:
    """Current account and session state folded from the whole event log."""
    return account_state(events).unionByName(session_state(events))


def daily_login_activity(events: DataFrame) -> DataFrame:
    ev = unique_events(events)
    et = F.col("event_type")
    return ev.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_if(et == "login_succeeded").alias("logins"),
        F.count_if(et == "login_failed").alias("failures"),
        F.count_if(et == "logout").alias("logouts"),
        F.count_if(et == "session_seen").alias("requests"),
        F.countDistinct("user_id").alias("users"))


def shared_ip_accounts(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per client address: estimated distinct accounts and exact event count."""
    ev = events.select(first_forwarded_address("ip_address").alias("address"), "account_id").where(
        F.col("address").isNotNull() & F.col("account_id").isNotNull())
    return ev.groupBy("address").agg(
        F.approx_count_distinct("account_id", rsd).alias("approx_accounts"),
        F.count(F.lit(1)).alias("events"))


def identity_keys(users: DataFrame, accounts: DataFrame) -> DataFrame:
    """(user id, typed normalised key) links between users and shared identifiers."""
    u = users.select(
        "id",
        F.concat(F.lit("email:"), F.lower(F.trim("email"))).alias("k1"),
        F.concat(F.lit("user:"), normalized_username(F.col("login_username"))).alias("k2"),
        F.concat(F.lit("phone:"), F.regexp_replace("phone", r"[^0-9]", "")).alias("k3"))
    keys = u.select("id", F.explode(F.array("k1", "k2", "k3")).alias("key"))
    login = accounts.select(
        F.col("user_id").alias("id"), F.concat(F.lit("login:"), F.lower(F.trim("login_email"))).alias("key"))
    all_keys = keys.unionByName(login).where(F.col("key").isNotNull() & ~F.col("key").endswith(":"))
    return all_keys.join(users.select("id"), "id", "left_semi").distinct()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node id of each node's component in a node-to-key graph.

    Labels propagate node -> key -> node, each step a grouped minimum that Spark
    aggregates partially, until no label changes. After each step a node also takes
    the label of its own label, so the rounds grow with the logarithm of the longest
    chain. Each round is checkpointed to the shared folder to keep the lineage short.
    """
    shared_dir(nodes.sparkSession)
    labels = nodes.select("id", F.col("id").alias("label"))
    while True:
        key_label = edges.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        via_keys = edges.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("nlabel"))
        new = labels.join(via_keys, "id", "left").select(
            "id", F.least("label", F.coalesce("nlabel", "label")).alias("label"),
            (F.col("nlabel") < F.col("label")).alias("_changed"))
        new = new.checkpoint(eager=True)
        labels = new.drop("_changed")
        if new.where(F.col("_changed")).isEmpty():
            return labels
        above = labels.select(F.col("id").alias("label"), F.col("label").alias("above"))
        labels = labels.join(above, "label", "left").select("id", F.coalesce("above", "label").alias("label"))


def identity_clusters(users: DataFrame, accounts: DataFrame) -> DataFrame:
    nodes = users.select("id").distinct()
    labels = connected_components(identity_keys(users, accounts), nodes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("id", F.col("label").alias("cluster_id"), "cluster_size")


def session_durations(events: DataFrame) -> DataFrame:
    """Per user: sessions started, lower-median and longest duration in seconds."""
    s = session_starts(events).select(
        "session_id", F.col("start_user_id").alias("user_id"), F.col("started_at").alias("start"), "last")
    cap = F.col("start") + F.expr(f"INTERVAL {SESSION_DAYS} DAYS")
    end = F.least("last", cap)
    dur = s.where(F.col("user_id").isNotNull()).select(
        "user_id", F.timestamp_diff("SECOND", F.col("start"), end).cast("bigint").alias("duration_s"))
    per_user = dur.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"), F.max("duration_s").alias("max_s"))
    ranked = number_rows(dur, ["user_id"], [F.col("duration_s").asc()])
    med = ranked.join(per_user, "user_id").where(
        F.col("position") == F.ceil(F.col("sessions") / 2)).select("user_id", F.col("duration_s").alias("median_s"))
    return per_user.join(med, "user_id").select("user_id", "sessions", "median_s", "max_s")


# ---------------------------------------------------------------- integrity

def _repeated(df: DataFrame, table: str, key: Column, unique: dict[str, Column]) -> DataFrame:
    """Rows that share a value declared unique; all rules of a table are counted together."""
    values = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), v.alias("value")) for rule, v in unique.items()]))
    rows = df.select(key.alias("row_key"), values.alias("v")).select("row_key", "v.*").where(F.col("value").isNotNull())
    many = rows.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    return rows.join(many, ["rule", "value"]).select(F.lit(table).alias("table_name"), "rule", "row_key")


def _broken(df: DataFrame, table: str, key: Column, checks: dict[str, Column]) -> DataFrame:
    """Rows for which a rule's condition of breach holds, found in one pass."""
    rules = F.explode(F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in checks.items()])))
    return df.select(F.lit(table).alias("table_name"), rules.alias("rule"), key.alias("row_key"))


def _null_checks(table: str, columns: list[str]) -> dict[str, Column]:
    return {f"{table}.{c} not null": F.col(c).isNull() for c in columns}


USER_NOT_NULL = ["employee_code", "login_username", "full_name", "initials", "role_title", "app_role",
                 "is_active", "metadata", "created_at", "updated_at"]


def constraint_violations(users: DataFrame, accounts: DataFrame, ledger: DataFrame, cache: DataFrame) -> DataFrame:
    """Rows breaking the declared key, unique, not-null, check and reference rules."""
    uk, role = F.col("id"), F.col("app_role")
    lk = F.concat_ws(":", "record_type", "record_id")
    parts = [
        _repeated(users, "app_users", uk, {
            "app_users.id primary key": F.col("id"),
            "app_users.employee_code unique": F.col("employee_code"),
            "app_users.email unique": F.col("email"),
            "app_users.lower(login_username) unique": F.lower("login_username")}),
        _broken(users, "app_users", uk, {
            "app_users.app_role check": role.isNotNull() & ~role.isin(*APP_ROLES),
            **_null_checks("app_users", USER_NOT_NULL)}),
        _repeated(accounts, "auth_accounts", uk, {
            "auth_accounts.id primary key": F.col("id"),
            "auth_accounts.user_id unique": F.col("user_id"),
            "auth_accounts.login_email unique": F.col("login_email")}),
        _broken(accounts, "auth_accounts", uk, _null_checks("auth_accounts", ["user_id", "login_email"])),
        accounts.where(F.col("user_id").isNotNull()).join(
            users.select(F.col("id").alias("user_id")), "user_id", "left_anti").select(
            F.lit("auth_accounts").alias("table_name"),
            F.lit("auth_accounts.user_id references app_users.id").alias("rule"), uk.alias("row_key")),
        _repeated(ledger, "job_records", lk, {
            "job_records.(record_type, record_id) primary key": F.struct("record_type", "record_id")}),
        ledger.where(F.col("proj_id").isNotNull()).join(
            cache.select("proj_id").distinct(), "proj_id", "left_anti").select(
            F.lit("job_records").alias("table_name"),
            F.lit("job_records.proj_id references cached_points.proj_id").alias("rule"), lk.alias("row_key")),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def cascade_delete(cache: DataFrame, ledger: DataFrame, accounts: DataFrame, events: DataFrame,
                   projects: DataFrame, users: DataFrame):
    """Reduced tables and the affected rows after removing projects and users.

    ``projects`` holds ``proj_id`` and ``users`` holds ``user_id`` values to remove.
    Returns (cache, ledger, accounts, events, affected).
    """
    pids = projects.select("proj_id").distinct()
    uids = users.select("user_id").distinct()
    del_cache = cache.join(pids, "proj_id", "left_semi")
    del_ledger = ledger.join(pids, "proj_id", "left_semi")
    del_accounts = accounts.join(uids, "user_id", "left_semi")
    gone_accounts = del_accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_acc_gone"))
    gone_users = uids.withColumn("_user_gone", F.lit(True))
    ev = events.join(gone_users, "user_id", "left").join(gone_accounts, "account_id", "left")
    hit = F.col("_user_gone").isNotNull() | F.col("_acc_gone").isNotNull()
    new_events = ev.select(*[
        F.when(F.col("_user_gone").isNotNull(), F.lit(None)).otherwise(F.col(c)).alias(c) if c == "user_id"
        else F.when(F.col("_acc_gone").isNotNull(), F.lit(None)).otherwise(F.col(c)).alias(c) if c == "account_id"
        else F.col(c)
        for c in events.columns])
    affected = (
        del_cache.select(F.lit("cached_points").alias("table_name"),
                         F.concat_ws(":", "proj_id", "point_id").alias("row_key"), F.lit("deleted").alias("effect"))
        .unionByName(del_ledger.select(F.lit("job_records").alias("table_name"),
                                       F.concat_ws(":", "record_type", "record_id").alias("row_key"),
                                       F.lit("deleted").alias("effect")))
        .unionByName(del_accounts.select(F.lit("auth_accounts").alias("table_name"), F.col("id").alias("row_key"),
                                         F.lit("deleted").alias("effect")))
        .unionByName(ev.where(hit).select(F.lit("auth_events").alias("table_name"), F.col("id").alias("row_key"),
                                          F.lit("nulled").alias("effect")))
    ).distinct()
    return (
        cache.join(pids, "proj_id", "left_anti"),
        ledger.join(pids, "proj_id", "left_anti"),
        accounts.join(uids, "user_id", "left_anti"),
        new_events,
        affected,
    )


def upsert_users_accounts(users: DataFrame, accounts: DataFrame, roster: DataFrame, now_col: Column | None = None):
    """Upsert a staff roster into users by employee code, then accounts by user.

    ``roster`` has employee_code, login_username, full_name, initials, role_title,
    app_role, division, region, email, phone and login_email. Existing user and
    account ids survive; new ones are derived from the employee code. Every
    rostered account is reactivated. Returns (users, accounts, changes).
    """
    now_col = now_col if now_col is not None else F.current_timestamp().cast("timestamp_ntz")
    owned = ["login_username", "full_name", "initials", "role_title", "app_role", "division", "region",
             "email", "phone"]
    r = roster.dropDuplicates(["employee_code"]).alias("r")
    u = users.alias("u")
    j = u.join(r, F.col("u.employee_code") == F.col("r.employee_code"), "full_outer")
    in_r = F.col("r.employee_code").isNotNull()
    in_u = F.col("u.id").isNotNull()
    new_id = F.coalesce(F.col("u.id"), F.concat(F.lit("user-"), F.sha2(F.col("r.employee_code"), 256).substr(1, 32)))
    cols = []
    for c in users.columns:
        if c == "id":
            cols.append(new_id.alias("id"))
        elif c == "employee_code":
            cols.append(F.coalesce(F.col("u.employee_code"), F.col("r.employee_code")).alias(c))
        elif c in owned:
            cols.append(F.when(in_r, F.col(f"r.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
        elif c == "is_active":
            cols.append(F.when(in_r, F.lit(True)).otherwise(F.col("u.is_active")).alias(c))
        elif c == "metadata":
            cols.append(F.coalesce(F.col("u.metadata"), F.lit("{}")).alias(c))
        elif c == "created_at":
            cols.append(F.coalesce(F.col("u.created_at"), now_col).alias(c))
        elif c == "updated_at":
            cols.append(F.when(in_r, now_col).otherwise(F.col("u.updated_at")).alias(c))
        else:
            cols.append(F.col(f"u.{c}").alias(c))
    user_action = F.when(~in_u, "insert").when(~in_r, "unchanged").otherwise("update")
    new_users = j.select(*cols, user_action.alias("action"), F.col("r.login_email").alias("_login_email"))
    want = new_users.where(F.col("_login_email").isNotNull()).select(
        F.col("id").alias("user_id"), F.col("_login_email").alias("login_email")).alias("w")
    a = accounts.alias("a")
    k = a.join(want, F.col("a.user_id") == F.col("w.user_id"), "full_outer")
    in_w = F.col("w.user_id").isNotNull()
    in_a = F.col("a.id").isNotNull()
    acols = []
    for c in accounts.columns:
        if c == "id":
            acols.append(F.coalesce(F.col("a.id"), F.concat(F.lit("acct-"), F.sha2(F.col("w.user_id"), 256).substr(1, 32))).alias(c))
        elif c == "user_id":
            acols.append(F.coalesce(F.col("a.user_id"), F.col("w.user_id")).alias(c))
        elif c == "login_email":
            acols.append(F.when(in_w, F.col("w.login_email")).otherwise(F.col("a.login_email")).alias(c))
        elif c == "is_active":
            acols.append(F.when(in_w, F.lit(True)).otherwise(F.col("a.is_active")).alias(c))
        elif c == "failed_login_count":
            acols.append(F.coalesce(F.col("a.failed_login_count"), F.lit(0)).alias(c))
        elif c == "password_hash":
            acols.append(F.coalesce(F.col("a.password_hash"), F.lit("")).alias(c))
        elif c == "created_at":
            acols.append(F.coalesce(F.col("a.created_at"), now_col).alias(c))
        elif c == "updated_at":
            acols.append(F.when(in_w, now_col).otherwise(F.col("a.updated_at")).alias(c))
        else:
            acols.append(F.col(f"a.{c}").alias(c))
    acct_action = F.when(~in_a, "insert").when(~in_w, "unchanged").otherwise("update")
    new_accounts = k.select(*acols, acct_action.alias("action"))
    changes = new_users.select(F.lit("user").alias("entity"), "id", "employee_code", "action").unionByName(
        new_accounts.join(new_users.select(F.col("id").alias("user_id"), "employee_code"), "user_id", "left").select(
            F.lit("account").alias("entity"), "id", "employee_code", "action"))
    return new_users.drop("action", "_login_email"), new_accounts.drop("action"), changes


# ---------------------------------------------------------------- jobs

def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a normalised application role and its rank."""
    return user_profiles(Tables(spark, data_dir).app_users)


def audit_log_append_job(spark: SparkSession, data_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Append captured events to the audit log with defaults; ids appended once."""
    audit_dir = audit_dir or new_run_dir(spark, "audit_log")
    path = f"{audit_dir}/auth_audit"
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    audit_log_append(Tables(spark, data_dir).auth_events, existing).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def resolve_login_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active account each login attempt's identifier names."""
    t = Tables(spark, data_dir)
    return resolve_login_identity(t.auth_events, t.auth_accounts, t.app_users)


def active_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session requests resolved to users while the session is live."""
    t = Tables(spark, data_dir)
    return active_sessions(t.auth_events, t.auth_accounts, t.app_users)


def access_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account and session state folded from the event log."""
    return access_state(Tables(spark, data_dir).auth_events)


def daily_login_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily logins, failures, logouts, requests and distinct users."""
    return daily_login_activity(Tables(spark, data_dir).auth_events)


def shared_ip_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts per client address."""
    return shared_ip_accounts(Tables(spark, data_dir).auth_events)


def identity_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into clusters that share an e-mail, username or phone."""
    t = Tables(spark, data_dir)
    return identity_clusters(t.app_users, t.auth_accounts)


def session_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, median and longest duration."""
    return session_durations(Tables(spark, data_dir).auth_events)


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking declared rules of the access tables and the ledger."""
    t = Tables(spark, data_dir)
    return constraint_violations(t.app_users, t.auth_accounts, t.job_records, t.cached_points)


def cascade_delete_run(spark: SparkSession, data_dir: str, projects: DataFrame, users: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Remove projects and users with their dependants; write the reduced tables.

    Returns one row per affected row: deleted cache, ledger and account rows,
    and access events whose user or account reference was nulled.
    """
    out_dir = out_dir or new_run_dir(spark, "cascade_delete")
    t = Tables(spark, data_dir)
    cache, ledger, accounts, events, affected = cascade_delete(
        t.cached_points, t.job_records, t.auth_accounts, t.auth_events, projects, users)
    for name, df in (("cached_points", cache), ("job_records", ledger), ("auth_accounts", accounts),
                     ("auth_events", events), ("affected", affected)):
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/affected")


def upsert_users_accounts_run(spark: SparkSession, data_dir: str, roster: DataFrame,
                              out_dir: str | None = None) -> DataFrame:
    """Upsert a staff roster into users and accounts; write both; return the changes."""
    out_dir = out_dir or new_run_dir(spark, "upsert_users_accounts")
    t = Tables(spark, data_dir)
    users, accounts, changes = upsert_users_accounts(t.app_users, t.auth_accounts, roster)
    users.write.mode("errorifexists").parquet(f"{out_dir}/app_users")
    accounts.write.mode("errorifexists").parquet(f"{out_dir}/auth_accounts")
    changes.write.mode("errorifexists").parquet(f"{out_dir}/changes")
    return spark.read.parquet(f"{out_dir}/changes")
