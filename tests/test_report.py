"""The summary report equals its sections computed one by one."""

from walletwatch.plans import jobs


def test_summary_sections_match_their_jobs(spark, odd_resolved):
    folder = odd_resolved
    got = {(r.section, r.metric): r.value for r in jobs.build_summary_report(spark, folder).collect()}
    expected = {}
    for k, v in jobs.fraud_stats(spark, folder).first().asDict().items():
        expected[("overview", k)] = float(v)
    for k, v in jobs.action_counts(spark, folder).first().asDict().items():
        expected[("actions", k)] = float(v)
    for r in jobs.case_stats(spark, folder).collect():
        expected[("case_status", r.case_status)] = float(r["count"])
    for r in jobs.fraud_by_channel(spark, folder).collect():
        name = "unknown" if r.channel is None else r.channel
        expected[("channels", f"{name}.total")] = float(r.total)
        expected[("channels", f"{name}.fraud_count")] = float(r.fraud_count)
        expected[("channels", f"{name}.fraud_rate")] = float(r.fraud_rate)
    latest = jobs.latest_metrics(spark, folder).first()
    for k in ("version", "auc_roc", "accuracy", "precision", "recall", "f1_score"):
        if latest[k] is not None:
            expected[("model", k)] = float(latest[k])
    for k, v in jobs.notification_stats(spark, folder).first().asDict().items():
        expected[("notifications", k)] = float(v)
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert abs(got[key] - value) <= 1e-9 * max(1.0, abs(value)), key
