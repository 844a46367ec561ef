"""Check that approximate queries stay within their stated error bounds."""

import numpy as np
import pytest

from gripelens.plans import estimates, shared_sql
from tests.compare import run_sql, settings


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict[tuple, tuple]:
    """Index rows by their first two columns, asserting that the key is unique."""
    rows = [tuple(row.values()) for row in rows.to_pylist()]
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def build_term_counts_sql(comments_sql: str) -> str:
    return f"""
    WITH texts AS MATERIALIZED (
        SELECT *, row_number() OVER () AS text_no, count(*) OVER (PARTITION BY route) AS n_total
        FROM ({shared_sql.build_normalised_query(comments_sql)})
    ), counts AS ({shared_sql.build_term_counts_query("texts", "text_no, route, n_total")})"""


def assert_exact_then_estimated(actual: dict, exact: dict) -> None:
    assert actual.keys() == exact.keys()
    for key, (n_rows, n_distinct) in exact.items():
        assert actual[key] == (n_rows, pytest.approx(n_distinct, rel=0.05, abs=2))


def test_approx_vocabulary_size_is_within_error_bounds(spark, data_dir):
    sql = f"""{build_term_counts_sql(shared_sql.ROUTED_COMMENTS)}
    SELECT route, n_words, sum(tf), count(DISTINCT term) FROM counts GROUP BY ALL"""
    actual = estimates.approx_vocabulary_size(spark, data_dir).toArrow()
    assert_exact_then_estimated(
        index_by_key(actual), index_by_key(run_sql(sql, data_dir))
    )


def test_approx_detractor_buyers_are_within_error_bounds(spark, data_dir):
    sql = """
    SELECT coalesce(site, 'all'), coalesce(month, 'all'), count(*), count(DISTINCT buyer_id)
    FROM (SELECT *, strftime(end_date, '%Y-%m') AS month FROM survey_responses)
    JOIN site_routes USING (site)
    WHERE rol = 'B' AND nps = -1 AND buyer_id IS NOT NULL AND month IS NOT NULL
    GROUP BY CUBE (site, month) HAVING count(*) > 0"""
    actual = estimates.approx_detractor_buyers(spark, data_dir).toArrow()
    assert_exact_then_estimated(
        index_by_key(actual), index_by_key(run_sql(sql, data_dir))
    )


@pytest.mark.parametrize(("error", "batch_rows"), [(0.001, 10_000), (0.009, 150)])
def test_approx_frequent_terms_are_within_error_bounds(
    spark, data_dir, error, batch_rows
):
    sql = f"""{build_term_counts_sql(shared_sql.DETRACTOR_COMMENTS)}
    SELECT route, term, count(*), n_total FROM counts GROUP BY ALL"""
    exact = index_by_key(run_sql(sql, data_dir))
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        actual = index_by_key(
            estimates.approx_frequent_terms(spark, data_dir, error=error).toArrow()
        )
    assert actual.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.01 * total
    }
    for key, (estimate, n_total) in actual.items():
        n, total = exact[key]
        assert n_total == total
        assert max(n, 0.01 * total) - error * total <= estimate <= n


def test_approx_confidence_quantiles_are_within_error_bounds(spark, data_dir):
    sql = """
    SELECT detraction_reason_1, date_trunc('month', response_end_dt)::DATE,
        list(detraction_reason_1_prob)
    FROM reason_predictions
    WHERE detraction_reason_1 IS NOT NULL AND response_end_dt IS NOT NULL
        AND detraction_reason_1_prob BETWEEN 0 AND 1
    GROUP BY ALL"""
    groups = index_by_key(run_sql(sql, data_dir))
    rows = sorted(estimates.approx_confidence_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*key, pct) for key in sorted(groups) for pct in (5, 25, 50, 75, 95)
    ]
    for reason, month, pct, n_rows, probability in rows:
        values = np.array(*groups[reason, month])
        assert n_rows == len(values) and probability in values
        assert (values < probability).sum() <= (pct + 1) / 100 * n_rows + 1
        assert (values <= probability).sum() >= (pct - 1) / 100 * n_rows - 1
