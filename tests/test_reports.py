"""Edge-case tests for the reports, checked against hand-computed values."""

from datetime import date, datetime, timedelta

import pytest

from gripelens.plans import evaluation, monitoring, reports, satisfaction
from tests.compare import assert_same_rows
from tests.tables import LATE_DELIVERY_REASON, published, response

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def report(spark, workspace_with):
    return lambda query, **rows_by_table: query(
        spark, workspace_with(**rows_by_table).inputs.root.path
    )


def make_complaint(order_id: int, response_date: date, reason: str) -> dict:
    return published(
        order_id, response_end_dt=response_date, detraction_reason_1=reason
    )


def test_quick_repeat_window_includes_exactly_720_hours(report):
    first_ts = datetime(2023, 3, 1, 12)
    second_ts = first_ts + timedelta(hours=720)
    third_ts = second_ts + timedelta(hours=720) + ONE_MICROSECOND
    rows = [
        response(1, buyer_id=7, end_date=first_ts),
        response(
            2,
            buyer_id=7,
            end_date=second_ts,
            order_id=1,
            detraction_reason_nps="Precio",
        ),
        response(
            3, buyer_id=7, end_date=third_ts, order_id=None, detraction_reason_nps=None
        ),
        *[response(4, buyer_id=8)] * 2,
        *(response(n, buyer_id=9, end_date=first_ts) for n in (5, 6)),
    ]
    assert_same_rows(
        report(satisfaction.repeat_detractors, survey_responses=rows),
        [
            (7, 3, 1, first_ts, third_ts, 1, "Precio"),
            (9, 2, 2, first_ts, first_ts, 1, LATE_DELIVERY_REASON),
        ],
    )


def test_nps_uses_latest_version_of_corrected_survey(report):
    corrected_row = response(1, nps=1, nota_nps=10, loaded_at=datetime(2024, 1, 5))
    other_rows = [response(2, nps=1, nota_nps=11), response(3, nps=0), response(4)]
    rows = [response(1), corrected_row, *other_rows]
    assert_same_rows(
        report(satisfaction.nps_by_quarter, survey_responses=rows),
        [("MLA", 2024, "Q1", 1, 1, 2, 25.0, 14 / 3)],
    )


def test_row_loaded_exactly_at_cutoff_is_not_late(report):
    cutoff = datetime(2024, 1, 6, 6)
    load_times = [
        cutoff,
        cutoff + ONE_MICROSECOND,
        cutoff + timedelta(hours=2) - ONE_MICROSECOND,
        None,
    ]
    rows = [response(n, loaded_at=loaded_at) for n, loaded_at in enumerate(load_times)]
    result_df = report(
        monitoring.missed_late_responses,
        survey_responses=rows,
        reason_predictions=[published(1)],
    )
    assert_same_rows(result_df, [("MLA", date(2024, 1, 1), 3, 2, 1, 2 / 3, 1)])


def test_day_without_comments_ends_missed_run_streak(report):
    days = [1, 2, 2, 4, 5]
    rows = [response(n, end_date=datetime(2023, 12, day)) for n, day in enumerate(days)]
    predictions = [make_complaint(9, date(2023, 12, 5), "a")]
    assert_same_rows(
        report(
            monitoring.missed_run_days,
            survey_responses=rows,
            reason_predictions=predictions,
        ),
        [
            (date(2023, 12, 1), date(2023, 12, 2), 2, 3),
            (date(2023, 12, 4), date(2023, 12, 4), 1, 1),
        ],
    )


def test_baseline_lookback_is_exactly_28_days(report):
    start = date(2023, 5, 1)
    boundary = date(2023, 5, 29)
    past_boundary = date(2023, 5, 30)
    dated_reasons = [
        (start, "a"),
        (start, "b"),
        (start, "b"),
        (start, "b"),
        (boundary, "a"),
        (past_boundary, "b"),
    ]
    rows = [
        make_complaint(n, *dated_reason) for n, dated_reason in enumerate(dated_reasons)
    ] * 2
    assert_same_rows(
        report(reports.reason_daily_trend, reason_predictions=rows),
        [
            (start, "a", 1, 0.25, None, None),
            (start, "b", 3, 0.75, None, None),
            (boundary, "a", 1, 1.0, 0.25, 4.0),
            (past_boundary, "b", 1, 1.0, 0.0, None),
        ],
    )


def test_previous_share_is_null_after_missing_quarter(report):
    rows = [
        make_complaint(1, date(2023, 6, 30), "a"),
        make_complaint(1, date(2023, 10, 1), "a"),
        make_complaint(1, date(2024, 1, 1), "a"),
        make_complaint(1, date(2024, 3, 31), "b"),
    ]
    assert_same_rows(
        report(reports.reason_share_by_quarter, reason_predictions=rows),
        [
            ("unknown", 2023, "Q2", "a", 1, 1.0, None),
            ("unknown", 2023, "Q4", "a", 1, 1.0, None),
            ("unknown", 2024, "Q1", "a", 1, 0.5, 1.0),
            ("unknown", 2024, "Q1", "b", 1, 0.5, 0.0),
        ],
    )


def test_metrics_are_zero_for_never_predicted_class(report):
    classes = [
        {"route": route, "y": y, "label": label, "intercept": 1.0 - y}
        for route in ("es", "pt")
        for y, label in enumerate("abc")
    ]
    examples = [
        {"example_id": n, "comments": "tarde", "detraction_reason": label}
        for n, label in enumerate("aaab")
    ]
    result_df = report(
        evaluation.stored_model_report,
        model_classes=classes,
        model_terms=[],
        labelled_es=examples,
    )
    assert_same_rows(
        result_df,
        [
            ("es", "a", 3, 4, 3, 0.75, 1.0, 6 / 7, 9 / 14),
            ("es", "b", 1, 0, 0, 0.0, 0.0, 0.0, 9 / 14),
        ],
    )
