"""Test the error bounds of approximate jobs and the holdout accuracy of predictive jobs."""

import math
from datetime import timedelta

import pytest

from demoyard.marketing.churn import churn_scores
from demoyard.marketing.forecasts import forecast_backtest
from demoyard.marketing.metrics import rolling_reach_approx
from demoyard.plain_sql import statement
from demoyard.runs.status import run_duration_quantiles
from demoyard.sources.output import JobOutput
from demoyard.usage.counts import top_notebooks_approx, usage_reach_approx
from tests.support import NOON, read_rows, run_sql, to_sorted_tuples


@pytest.fixture(params=["data_dir", "rough_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(sql, cte_name, input_dir):
    return to_sorted_tuples(
        run_sql(f"WITH {cte_name} AS ({statement(cte_name)}) {sql}", input_dir)
    )


def assert_close_counts(estimates, exact_counts, num_key_columns):
    estimates, exact_counts = (
        {row[:num_key_columns]: row[num_key_columns:] for row in rows}
        for rows in (estimates, exact_counts)
    )
    assert estimates.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        for estimate, exact_count in zip(estimates[key], counts):
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_rolling_reach(spark, folder):
    windows = ", ".join(
        f"count(DISTINCT customer_id) FILTER (day - date < {days})"
        for days in (7, 28, 91)
    )
    exact_counts = exact(
        f""", got AS (FROM clean_events WHERE event_type = 'delivered' AND customer_id IS NOT NULL)
        SELECT day, {windows} FROM (SELECT DISTINCT date AS day FROM got) JOIN got ON date <= day
        GROUP BY day""",
        "clean_events",
        folder,
    )
    assert_close_counts(
        to_sorted_tuples(rolling_reach_approx(spark, folder)), exact_counts, 1
    )


def test_high_cardinality_reach_ignores_duplicates_and_row_order(spark, tables):
    events = [
        {
            "event_type": "delivered",
            "customer_id": f"c{n}",
            "event_ts": NOON + timedelta(n // 30_000),
        }
        for n in range(30_100)
    ]
    baseline = to_sorted_tuples(rolling_reach_approx(spark, tables(mail_events=events)))
    assert baseline == to_sorted_tuples(
        rolling_reach_approx(spark, tables(mail_events=events[::-1] + events))
    )
    assert [row[1] for row in baseline] == pytest.approx([30_000, 30_100], rel=0.03)


def test_usage_reach(spark, folder):
    exact_counts = exact(
        """SELECT demo_name, month, count(DISTINCT org_id), count(DISTINCT user_hash)
        FROM (SELECT *, date_trunc('month', hit_ts)::DATE AS month FROM parsed_hits)
        WHERE hit_ts IS NOT NULL AND demo_name IS NOT NULL
        GROUP BY CUBE (demo_name, month) HAVING count(*) > 0""",
        "parsed_hits",
        folder,
    )
    assert_close_counts(
        to_sorted_tuples(usage_reach_approx(spark, folder)), exact_counts, 2
    )


def test_top_notebooks(spark, folder):
    rows = exact(
        """SELECT demo_name, notebook, count(*) FROM parsed_hits
        WHERE event = 'VIEW' AND demo_name IS NOT NULL AND notebook IS NOT NULL GROUP BY ALL""",
        "parsed_hits",
        folder,
    )
    view_counts = {row[:2]: row[2] for row in rows}
    total = sum(view_counts.values())
    estimates = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(top_notebooks_approx(spark, folder))
    }
    assert {key for key, count in view_counts.items() if count >= 0.005 * total} <= set(
        estimates
    )
    for key, (estimate, total_views) in estimates.items():
        assert view_counts[key] >= 0.004 * total
        assert abs(estimate - view_counts[key]) <= 0.001 * total
        assert total_views == total


def test_duration_quantiles(spark, folder):
    durations = dict(
        exact(
            """SELECT job_id, list_sort(list(end_time - start_time)) FROM polled_runs
            WHERE life_cycle_state = 'TERMINATED' AND start_time > 0 AND end_time >= start_time
            GROUP BY ROLLUP (job_id) HAVING count(*) > 0""",
            "polled_runs",
            folder,
        )
    )
    rows = to_sorted_tuples(run_duration_quantiles(spark, folder))
    assert len(rows) == len(durations)
    for job_id, count, min_duration, max_duration, *quantiles in rows:
        values = durations[job_id]
        assert (count, min_duration, max_duration) == (
            len(values),
            values[0],
            values[-1],
        )
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.01) * count), 1)
            assert estimate in values[min_rank - 1 : math.ceil((q + 0.01) * count)]


@pytest.mark.parametrize("event_type", ["open", "sent"])
def test_forecast_is_robust_to_old_outlier_event(
    spark, data_dir, tables, output_dir, event_type
):
    outlier = {
        "event_id": -1,
        "event_type": event_type,
        "event_ts": NOON.replace(year=1970),
    }
    events = [*read_rows(data_dir, "mail_events"), outlier]
    forecast_backtest(spark, tables(mail_events=events), output_dir)
    errors = JobOutput(spark, output_dir).read("volume_backtest_errors").collect()
    assert all(row.model_error <= 0.5 * row.baseline_error for row in errors)


def test_forecast_has_no_holdout_leakage(spark, tiny_dir, tables):
    events = read_rows(tiny_dir, "mail_events")
    latest_ts = max(event["event_ts"] for event in events if event["event_ts"])
    holdout_events = [
        {
            "event_id": -n,
            "event_type": "sent",
            "event_ts": latest_ts - timedelta(n % 28),
        }
        for n in range(300)
    ]
    original_forecast = to_sorted_tuples(
        forecast_backtest(spark, tiny_dir).drop("actual")
    )
    assert (
        to_sorted_tuples(
            forecast_backtest(spark, tables(mail_events=events + holdout_events)).drop(
                "actual"
            )
        )
        == original_forecast
    )


def test_forecast_without_history_is_zero(spark, tables, empty_dir):
    input_dir = tables(mail_events=[{"event_type": "open", "event_ts": NOON}])
    assert [
        row[2:] for row in to_sorted_tuples(forecast_backtest(spark, input_dir))
    ] == [(0, 0.0)] * 56
    assert forecast_backtest(spark, empty_dir).isEmpty()


def test_churn_model_meets_auc_threshold_without_label_leakage(
    spark, data_dir, output_dir, tables
):
    scores = to_sorted_tuples(churn_scores(spark, data_dir, output_dir))
    customers = exact("SELECT id FROM newest_records", "newest_records", data_dir)
    assert sorted(row[:1] for row in scores) == sorted(customers)
    negatives, positives = (
        [row[3] for row in scores if row[1:3] == (label, "test")] for label in (0, 1)
    )
    auc = (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )
    metrics = (
        JobOutput(spark, output_dir)
        .read("churn_quality")
        .where("data_split = 'test'")
        .first()
    )
    assert auc >= 0.75
    assert metrics.area_under_roc == pytest.approx(auc)

    records = read_rows(data_dir, "raw_customers")
    for record in records:
        if (record["id"] or "").strip().endswith(("0", "5")):
            record["customer_segment"] = (
                "New" if record["customer_segment"] == "Churned" else "Churned"
            )
    flipped_labels_dir = tables(
        raw_customers=records, mail_events=read_rows(data_dir, "mail_events")
    )
    assert {
        row[0]: row[3]
        for row in to_sorted_tuples(churn_scores(spark, flipped_labels_dir))
    } == {row[0]: row[3] for row in scores}


def test_all_customers_are_scored_even_without_labels(spark, tables, rough_dir):
    single_customer_dir = tables(
        raw_customers=[{"id": "c1", "lifetime_value": "9" * 400}]
    )
    assert to_sorted_tuples(churn_scores(spark, single_customer_dir)) == [
        ("c1", None, "unlabelled", 0.5)
    ]
    assert all(
        0 <= row[3] <= 1 for row in to_sorted_tuples(churn_scores(spark, rough_dir))
    )
