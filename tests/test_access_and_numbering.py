"""Access-state folding, identity clusters, durations and skew-safe numbering.

Users, accounts and events here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from geoledger.operators import access
from geoledger.operators.positions import max_before, number_rows

EV_DDL = ("id string, event_type string, account_id string, user_id string, session_id string, "
          "login_identifier string, ip_address string, user_agent string, metadata string, created_at timestamp_ntz")


def t(minute):
    return dt.datetime(2025, 1, 1, 12, 0) + dt.timedelta(minutes=minute)


def events(spark, rows):
    return spark.createDataFrame(
        [(i, e, a, u, s, None, None, None, None, t(m)) for i, e, a, u, s, m in rows], EV_DDL)


def test_failures_count_after_latest_success(spark):
    ev = events(spark, [
        ("e1", "login_failed", "A", "U", None, 0), ("e2", "login_failed", "A", "U", None, 1),
        ("e3", "login_succeeded", "A", "U", "S1", 2), ("e4", "login_failed", "A", "U", None, 3),
        ("e4", "login_failed", "A", "U", None, 3),
        ("e5", "session_seen", "A", "U", "S1", 4), ("e6", "logout", "A", "U", "S1", 5),
        ("e7", "login_failed", "B", None, None, 1),
    ])
    state = {(r.kind, r.subject): r for r in access.access_state(ev).collect()}
    a = state[("account", "A")]
    assert (a.failed_count, a.last_failed_at, a.last_login_at) == (1, t(3), t(2))
    assert state[("account", "B")].failed_count == 1 and state[("account", "B")].last_login_at is None
    s = state[("session", "S1")]
    assert (s.started_at, s.expires_at, s.last_seen_at, s.revoked_at) == (t(2), t(2) + dt.timedelta(days=30), t(5), t(5))


def test_identity_clusters_are_transitive(spark):
    users = spark.createDataFrame(
        [("u1", "a@x.org", "amy", "111"), ("u2", "A@X.org ", "bob", "222"), ("u3", "c@x.org", "b.o.b", "333"),
         ("u4", "d@x.org", "dan", "(333)"), ("u5", "e@x.org", "eve", None)],
        "id string, email string, login_username string, phone string")
    accounts = spark.createDataFrame([("k1", "u5", "solo@x.org")], "id string, user_id string, login_email string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in access.identity_clusters(users, accounts).collect()}
    assert got == {"u1": ("u1", 4), "u2": ("u1", 4), "u3": ("u1", 4), "u4": ("u1", 4), "u5": ("u5", 1)}


def test_session_durations_lower_median(spark):
    rows = []
    for i, minutes in enumerate([10, 30, 20, 40]):
        s = f"S{i}"
        rows += [(f"a{i}", "login_succeeded", "A", "U", s, 0), (f"b{i}", "session_seen", "A", "U", s, minutes)]
    out = access.session_durations(events(spark, rows)).collect()
    assert [(r.user_id, r.sessions, r.median_s, r.max_s) for r in out] == [("U", 4, 1200, 2400)]


def test_number_rows_matches_row_number_under_skew(spark):
    hot = [("hot", i % 97, i) for i in range(3000)]
    cold = [(f"k{i % 13}", i % 7, i) for i in range(500)]
    df = spark.createDataFrame(hot + cold + [(None, 1, -1), (None, 0, -2)], "g string, a int, b int")
    order = [F.col("a").asc(), F.col("b").desc()]
    got = number_rows(df, ["g"], order, partitions=16)
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    def key(r):
        return (r.g or "", r.a, r.b, r.position)

    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_max_before_matches_brute_force(spark):
    rows = [(i, (i * 7919) % 1000) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, v int")
    got = {r.k: r.m for r in max_before(df, "k", "v", "m", partitions=8).collect()}
    running, want = None, {}
    for k, v in rows:
        want[k] = running
        running = v if running is None else max(running, v)
    assert got == want


def test_strata_match_a_sequential_merge(spark, sf001):
    from geoledger.operators.quality import stratum_sequence_merge
    from geoledger.sources.tables import read_table

    geo = read_table(spark, sf001, "geology_intervals")
    got = sorted((r.clnt_id, r.proj_id, r.point_id, float(r.top), float(r.base), r.legend or "", r.intervals)
                 for r in stratum_sequence_merge(geo).collect())
    points: dict = {}
    for r in geo.dropDuplicates(["clnt_id", "proj_id", "point_id", "top", "base"]).collect():
        points.setdefault((r.clnt_id, r.proj_id, r.point_id), []).append((float(r.top), float(r.base), r.legend))
    want = []
    for key, rows in points.items():
        current = None
        for top, base, legend in sorted(rows, key=lambda x: (x[0], x[1])):
            if (current and legend is not None and current[2] is not None and legend == current[2]
                    and top <= current[1]):
                current[1] = max(current[1], base)
                current[3] += 1
            else:
                if current:
                    want.append((*key, current[0], current[1], current[2] or "", current[3]))
                current = [top, base, legend, 1]
        want.append((*key, current[0], current[1], current[2] or "", current[3]))
    assert got == sorted(want)


def test_long_chains_need_few_rounds(spark, monkeypatch):
    size, rounds = 200, []
    nodes = spark.range(1, size + 1)
    edges = nodes.select("id", F.explode(F.array("id", F.col("id") + 1)).alias("key"))
    frame = type(nodes)
    saved = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, eager=True: rounds.append(1) or saved(self, eager))
    found = access.connected_components(edges, nodes)
    assert [r.label for r in found.collect()] == [1] * size
    assert len(rounds) < 15
