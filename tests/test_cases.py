"""Small cases with known answers, including boundary rows."""

import datetime

from tests.tables import at, folder_with
from tidemark.plans import accounts, correlation, custom, delivery, ingest, lateness, running
from tidemark.plans import sequences, traffic
from tidemark.session import table


def epoch(ts):
    """Seconds since 1970 of a collected timestamp (naive values are UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    return round(ts.timestamp(), 3)


def secs(ts):
    """Seconds after the tables' base instant."""
    return round(epoch(ts) - at(0).timestamp(), 3)


def test_replicate_by_behavior(spark):
    folder = folder_with(spark, behavior_lines=[
        (1, "u,i,c,pv,100"), (2, "u,i,c,cart,100"), (3, "u,i,c,fav,100"), (4, "u,i,c,buy,100"),
        (5, "u,i,c,PV,100"), (6, "u,i,c,cart,x"),
    ])
    got = sorted((r.line_id, r.copy) for r in ingest.replicate_by_behavior(spark, folder).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]


def test_square_readings_reports_task(spark):
    folder = folder_with(spark, sensor_readings=[(1, "s", 1, at(0), None), (2, "s", 2, at(1), None),
                                                 (3, "s", 3, at(2), None), (4, "s", None, at(3), None)])
    got = sorted((r.reading_id, r.squared) for r in ingest.square_readings(spark, folder).collect())
    assert got == [(1, 1), (2, 4), (3, 9), (4, None)]
    assert all(r.task >= 0 for r in ingest.square_readings(spark, folder).collect())


def test_running_sum_and_max(spark):
    folder = folder_with(spark, spend_log=[(1, "1", 3, at(0)), (2, "1", 4, at(1)), (3, "1", None, at(2)),
                                           (4, "2", None, at(3)), (5, "2", -2, at(4))])
    sums = {r.spend_id: r.running_total for r in running.running_user_spend(spark, folder).collect()}
    maxes = {r.spend_id: r.running_max for r in running.running_user_max_spend(spark, folder).collect()}
    assert sums == {1: 3, 2: 7, 3: 7, 4: 0, 5: -2}
    assert maxes == {1: 3, 2: 4, 3: 4, 4: None, 5: -2}


def test_running_word_count(spark):
    folder = folder_with(spark, word_lines=[(1, "hello stream"), (2, "hello demo")])
    got = sorted((r.line_id, r.pos, r.word, r.n) for r in running.word_count_running(spark, folder).collect())
    assert got == [(1, 0, "hello", 1), (1, 1, "stream", 1), (2, 0, "hello", 2), (2, 1, "demo", 1)]


def test_changelog_and_final_counts(spark):
    folder = folder_with(spark, url_visits=[
        (1, "Mary", "/home", at(0), at(0)), (2, "Bob", "/cart", at(1), at(1)),
        (3, "Mary", "/prod?id=1", at(2), at(2)), (3, "Mary", "/prod?id=1", at(2), at(2)),
        (4, "Liz", None, at(3), at(3)),
    ])
    got = sorted((r.visit_id, r.op, r.user_id, r.cnt) for r in running.user_url_count_changelog(spark, folder).collect())
    assert got == [(1, "+I", "Mary", 1), (2, "+I", "Bob", 1), (3, "+U", "Mary", 2), (3, "-U", "Mary", 1),
                   (4, "+I", "Liz", 0)]
    final = {r.user_id: r.cnt for r in traffic.sql_user_url_count(spark, folder).collect()}
    assert final == {"Mary": 2, "Bob": 1, "Liz": 0}


def test_hourly_user_views(spark):
    hours = [("Mary", 0), ("Bob", 0), ("Mary", 120), ("Liz", 122), ("Bob", 150), ("Mary", 2), ("Mary", 55),
             ("Bob", 61), ("Liz", 90), ("Liz", 119), ("Bob", 160)]
    folder = folder_with(spark, url_visits=[
        (i, u, "/x", at(m * 60 + 12 * 3600), at(m * 60 + 12 * 3600)) for i, (u, m) in enumerate(hours)
    ])
    got = sorted((secs(r.window_start) // 3600, r.user_id, r.cnt) for r in traffic.sql_hourly_user_views(spark, folder).collect())
    assert got == [(12, "Bob", 1), (12, "Mary", 3), (13, "Bob", 1), (13, "Liz", 2), (14, "Bob", 2), (14, "Liz", 1),
                   (14, "Mary", 1)]


def test_ranking_breaks_ties_by_item(spark):
    folder = folder_with(spark, behavior_lines=[(1, "u,b,c,pv,3600"), (2, "u,a,c,pv,3600")])
    rows = [r for r in traffic.hot_items(spark, folder).collect() if epoch(r.window_start) == 3600]
    assert [(r.rank, r.item_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, "a"), (2, "b")]


def test_tumbling_offset_and_sliding_bounds(spark):
    folder = folder_with(spark, key_lines=[(1, "k 1"), (2, "k 2"), (3, "k 12")])
    got = sorted(epoch(r.window_start) for r in traffic.offset_tumbling_count(spark, folder).collect())
    assert got == [-8, 2, 12]


def test_sessions_share_exact_gap(spark):
    folder = folder_with(spark, key_lines=[(1, "k 0"), (2, "k 10"), (3, "k 20.001")])
    got = sorted((epoch(r.session_start), epoch(r.session_end), r.n) for r in traffic.key_sessions(spark, folder).collect())
    assert got == [(0, 20, 2), (20.001, 30.001, 1)]


def test_history_join_pairs_all(spark):
    folder = folder_with(
        spark,
        order_log=[(1, "a", "create", at(1)), (2, "b", "create", at(2)), (3, "c", "create", at(3)), (11, "a", "pay", at(4))],
        payment_log=[(101, "a", "aa", 1, at(1)), (102, "b", "bb", 1, at(2)), (103, "c", "cc", 1, at(3)),
                     (104, "b", "bb2", 1, at(4))],
    )
    got = sorted((r.event_id, r.channel) for r in correlation.order_payment_history_join(spark, folder).collect())
    assert got == [(1, "aa"), (2, "bb"), (2, "bb2"), (3, "cc"), (11, "aa")]


def test_interval_join_inclusive_bounds(spark):
    t = 1772409600
    lines = [(1, f"u,x,c,buy,{t + 20 * 60}")] + [
        (10 + m, f"u,i{m},c,pv,{t + m * 60}") for m in (5, 12, 25, 26, 10)
    ] + [(99, f"v,z,c,pv,{t + 20 * 60}")]
    folder = folder_with(spark, behavior_lines=lines)
    got = sorted(r.view_item_id for r in correlation.order_view_interval_join(spark, folder).collect())
    assert got == ["i10", "i12", "i25"]


def test_window_join_same_window_only(spark):
    folder = folder_with(
        spark,
        order_log=[(1, "a", "create", at(1)), (2, "b", "create", at(3)), (3, "a", "create", at(70))],
        payment_log=[(11, "a", None, None, at(1)), (12, "b", None, None, at(4)), (13, "b", None, None, at(3)),
                     (14, "a", None, None, at(80)), (15, "a", None, None, at(5))],
    )
    got = sorted((r.event_id, r.payment_id) for r in correlation.order_payment_window_join(spark, folder).collect())
    assert got == [(1, 11), (2, 12), (2, 13)]


def test_reconcile_cases(spark):
    folder = folder_with(
        spark,
        order_log=[(1, "1", "create", at(1)), (2, "2", "create", at(2)), (5, "9", "create", at(1)),
                   (6, "9", "create", at(2))],
        payment_log=[(12, "2", None, None, at(3)), (13, "3", None, None, at(5)), (11, "1", None, None, at(30)),
                     (19, "9", None, None, at(3))],
    )
    got = {(r.side, r.id): (r.status, r.partner_id, r.first) for r in correlation.order_payment_reconcile(spark, folder).collect()}
    assert got == {
        ("order", 1): ("unmatched", None, None),
        ("payment", 11): ("unmatched", None, None),
        ("order", 2): ("matched", 12, "order"),
        ("payment", 12): ("matched", 2, "order"),
        ("payment", 13): ("unmatched", None, None),
        ("order", 5): ("superseded", None, None),
        ("order", 6): ("matched", 19, "order"),
        ("payment", 19): ("matched", 6, "order"),
    }


def test_rule_filter_as_of(spark):
    folder = folder_with(
        spark,
        url_rules=[(1, "/a", at(2)), (2, "/b", at(5))],
        url_visits=[(1, "u", "/a", at(1), at(1)), (2, "u", "/a", at(3), at(3)), (3, "u", "/a", at(6), at(6)),
                    (4, "u", "/b", at(7), at(7)), (5, "u", "", at(0), at(0)), (6, "u", None, at(8), at(8))],
    )
    got = sorted((r.visit_id, r.rule_id) for r in correlation.url_rule_filter(spark, folder).collect())
    assert got == [(2, 1), (4, 2), (5, None)]


def test_rule_filter_scan_path_matches_broadcast(spark):
    from tidemark.operators.joins import filter_by_rule_in_force

    visits = spark.createDataFrame([(i, "/a" if i % 3 else "/b", at(i)) for i in range(40)], "id long, url string, ts timestamp")
    rules = spark.createDataFrame([(1, "/a", at(5)), (2, "/b", at(5)), (3, "/a", at(20)), (4, "/b", at(31))],
                                  "rule_id long, url string, ts timestamp")
    kw = dict(row_ts="ts", row_value="url", rule_ts="ts", rule_id="rule_id", rule_value="url", initial="")
    small = sorted(tuple(r) for r in filter_by_rule_in_force(visits, rules, **kw).collect())
    large = sorted(tuple(r) for r in filter_by_rule_in_force(visits, rules, broadcast_bytes=0, **kw).collect())
    assert small == large and len(small) > 0


def test_login_patterns(spark):
    folder = folder_with(spark, login_log=[
        (1, "user-1", "fail", at(1)), (2, "user-1", "fail", at(2)), (3, "user-2", "success", at(3)),
        (4, "user-1", "fail", at(3)), (5, "user-1", "fail", at(4)), (5, "user-1", "fail", at(4)),
        (6, "user-3", "fail", at(1)), (7, "user-3", "fail", at(2)), (8, "user-3", "success", at(3)),
        (9, "user-3", "fail", at(4)), (10, "user-4", "fail", at(1)), (11, "user-4", "FAIL", at(2)),
        (12, "user-4", "fail", at(3)), (13, "user-4", None, at(4)),
    ])
    alerts = sorted((r.login_id, r.fails) for r in sequences.login_state_machine(spark, folder).collect())
    assert alerts == [(4, 3), (5, 4)]
    matches = sorted(tuple(r)[:4] for r in sequences.login_fail_pattern(spark, folder).collect())
    assert matches == [("user-1", 1, 2, 4), ("user-1", 2, 4, 5)]


def test_pay_timeout_cases(spark):
    folder = folder_with(spark, order_log=[
        (1, "order-1", "create", at(1)), (2, "order-2", "create", at(2)), (3, "order-1", "pay", at(3)),
        (4, "o3", "create", at(1)), (5, "o3", "pay", at(6)),
        (6, "o4", "create", at(1)), (7, "o4", "modify", at(2)), (8, "o4", "pay", at(3)),
    ])
    got = {r.create_id: (r.status, r.pay_id, r.timeout_at and secs(r.timeout_at)) for r in sequences.order_pay_timeout(spark, folder).collect()}
    assert got == {1: ("paid", 3, None), 2: ("timeout", None, 7.0), 4: ("timeout", None, 6.0)}


def test_marker_watermark_and_window_diversion(spark):
    folder = folder_with(spark, sensor_readings=[
        (1, "s", 1, at(1), at(0.999)), (2, "s", 2, at(2), at(1.999)), (3, "s", 3, at(5), at(4.999)),
        (4, "s", 4, at(4), None),
    ])
    late = {r.reading_id: r.status for r in lateness.split_late_readings(spark, folder).collect()}
    assert late == {1: "main", 2: "main", 3: "main", 4: "late"}
    rows = sorted((r.kind, r.n, r.reading_id) for r in lateness.window_late_output(spark, folder).collect())
    assert rows == [("count", 1, None), ("count", 2, None), ("diverted", None, 4)]


def test_flag_late_is_strict(spark):
    folder = folder_with(spark, sensor_readings=[(1, "s", 1, at(5), None), (2, "s", 1, at(4.999), None),
                                                 (3, "s", 1, at(4.998), None)])
    got = {r.reading_id: r.late for r in lateness.flag_late_readings(spark, folder).collect()}
    assert got == {1: False, 2: False, 3: True}


def test_allowed_lateness_fires_updates_and_diverts(spark):
    folder = folder_with(spark, key_lines=[(1, "k 101"), (2, "k 110"), (3, "k 101"), (4, "k 120"), (5, "k 101")])
    rows = sorted((r.kind, r.window_start and epoch(r.window_start), r.n, r.line_id)
                  for r in lateness.allowed_lateness_windows(spark, folder).collect())
    firsts = [r for r in rows if r[0] == "first"]
    assert ("first", 98, 1, None) in firsts and ("first", 100, 1, None) in firsts
    assert ("update", 98, 2, 3) in rows and ("update", 100, 2, 3) in rows
    assert ("diverted", None, None, 5) in rows
    assert len([r for r in firsts if r[1] in (106, 108, 110, 116, 118, 120)]) == 6


def test_anchored_windows(spark):
    folder = folder_with(spark, sensor_readings=[(1, "s", 2, at(1), None), (2, "s", 4, at(9), None),
                                                 (3, "s", 6, at(11), None), (4, "s", 8, at(25), None)])
    got = sorted((secs(r.window_start), r.n, r.avg) for r in sequences.sensor_anchored_windows(spark, folder).collect())
    assert got == [(1, 2, 3.0), (11, 1, 6.0), (25, 1, 8.0)]


def test_rising_alert_fall_cancels(spark):
    folder = folder_with(spark, sensor_readings=[(1, "s", 1, at(0), None), (2, "s", 2, at(0.3), None),
                                                 (3, "s", 1, at(0.6), None), (4, "t", 1, at(0), None),
                                                 (5, "t", 3, at(0.5), None), (6, "t", 3, at(2), None)])
    got = sorted((r.sensor_id, secs(r.alert_at), r.started_by) for r in sequences.sensor_rising_alert(spark, folder).collect())
    assert got == [("t", 1.5, 5)]


def test_upserts_latest_wins(spark):
    folder = folder_with(spark, kv_updates=[(1, "key", 1, at(0)), (2, "key", 2, at(1)), (3, "other", None, at(2)),
                                            (4, "threshold-12", 5, at(3)), (5, "ключ-1", -3, at(4))])
    jdbc = {r.k: r.v for r in delivery.kv_jdbc_upsert(spark, folder).collect()}
    assert jdbc == {"key": 2, "other": None, "ключ-1": -3}
    hashed = {r.field: r.value for r in delivery.kv_hash_upsert(spark, folder).collect()}
    assert hashed == {"key": "2", "threshold-12": "5", "ключ-1": "-3"}


def test_union_progress_needs_both_sources(spark):
    folder = folder_with(
        spark,
        url_visits=[(1, "u", "/a", at(10), at(11)), (2, "u", "/a", at(20), at(21))],
        spend_log=[(7, "u", 5, at(12))],
    )
    got = [(r.source, r.id, r.watermark and secs(r.watermark)) for r in correlation.visit_spend_union_progress(spark, folder).collect()]
    assert sorted(got) == sorted([("visit", 1, None), ("spend", 7, None), ("visit", 2, 4.999)])


def test_large_amounts_stay_exact_next_to_nulls(spark):
    """Made-up amounts beyond what a float can hold."""
    large = 2**53 + 1
    folder = folder_with(
        spark,
        spend_log=[(1, "a", large, at(0)), (2, "a", None, at(1)), (3, "b", None, at(2))],
        order_log=[(1, "o", "create", at(0)), (2, "p", "pay", at(1))],
        payment_log=[(1, "o", "card", large, at(0)), (2, "o", None, None, at(1)), (3, "q", "card", None, at(2))],
    )
    assert {(r.user_id, r.n, r.total) for r in custom.user_spend_stats(spark, folder).collect()} == {("a", 1, large), ("b", 0, 0)}
    totals = {tuple(r) for r in custom.order_payment_totals(spark, folder).collect()}
    assert totals == {("o", 1, 2, large), ("p", 0, 0, 0), ("q", 0, 1, 0)}


def test_account_takeover_counts_spends_of_the_hour(spark):
    folder = folder_with(
        spark,
        login_log=[(i, "u", "fail", at(i)) for i in range(4)] + [(4, "u", "success", at(4)), (5, "u", "success", at(5))]
        + [(i, "v", "fail", at(i)) for i in range(10, 13)] + [(13, "v", "FAIL", at(13)), (14, "v", "success", at(14))]
        + [(i, "w", "fail", at(i)) for i in range(20, 23)] + [(23, "w", "success", at(23))],
        spend_log=[(1, "u", 7, at(4)), (2, "u", -2, at(3604)), (3, "u", 9, at(3604.001)), (4, "u", None, at(60))],
    )
    got = {r.login_id: (r.user_id, r.fails, secs(r.attack_start), r.spends, r.spent)
           for r in accounts.account_takeovers(spark, folder).collect()}
    assert got == {4: ("u", 4, 0, 3, 5), 23: ("w", 3, 20, 0, None)}


def test_order_status_history_periods_join_up(spark):
    folder = folder_with(spark, order_log=[
        (1, "o", "create", at(0)), (3, "o", "pay", at(5)), (2, "o", "modify", at(5)), (4, "o", "pay", at(6)),
        (5, "o", "cancel", at(7)), (6, "p", "PAY", at(1)),
    ])
    got = sorted((r.order_id, secs(r.valid_from), r.valid_to and secs(r.valid_to), r.status, r.event_id)
                 for r in accounts.order_status_history(spark, folder).collect())
    assert got == [("o", 0, 5, "create", 1), ("o", 5, 7, "pay", 3), ("o", 7, None, "cancel", 5), ("p", 1, None, "PAY", 6)]


def test_daily_settlement_counts_everything_once(spark):
    folder = folder_with(
        spark,
        order_log=[(1, "a", "create", at(0)), (2, "a", "create", at(90_000)), (3, "b", "create", at(0)), (4, "c", "pay", at(0))],
        payment_log=[(1, "a", "card", 5, at(10)), (2, "a", "card", None, at(10)), (3, "c", None, 7, at(90_000))],
    )
    got = {(r.day.day, r.channel, r.outcome): (r.n, r.amount) for r in accounts.daily_settlement(spark, folder).collect()}
    assert got == {(2, "card", "settled"): (1, 5), (2, "card", "repeated"): (1, None), (3, None, "no_order"): (1, 7),
                   (2, None, "unpaid"): (1, None)}
