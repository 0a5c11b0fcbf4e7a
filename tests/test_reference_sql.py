"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the sf0.01 tables and on the odd copy (NULLs, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from riskframe.plans import curves, grade_model, history, market, orders, performance, positions, screening, tape, validation
from riskframe.plans.reference_sql import reference_sql
from riskframe.sources import ingest
from riskframe.streaming import history as stream_history
from riskframe.streaming import market as stream_market
from riskframe.streaming import messages as stream_messages
from riskframe.streaming import orders as stream_orders
from tests.conftest import assert_same_rows, data_root, duckdb_rows

JOBS = {
    "revol_util_parse": tape.revol_util_parse,
    "credit_ratios": tape.credit_ratios,
    "exclude_bad_loans": tape.exclude_bad_loans,
    "loan_labels_delinquent": tape.loan_labels_delinquent,
    "loan_labels_charged_off": tape.loan_labels_charged_off,
    "loan_profit": tape.loan_profit,
    "portfolio_return_by_grade": tape.portfolio_return_by_grade,
    "default_rate_by_grade": tape.default_rate_by_grade,
    "expected_loss_by_grade": tape.expected_loss_by_grade,
    "level_counts": tape.level_counts,
    "category_levels": tape.category_levels,
    "prepare_tape": tape.prepare_tape,
    "credit_line_vintage_default": tape.credit_line_vintage_default,
    "grade_logit_scores": grade_model.grade_logit_scores,
    "grade_logit_coefficients": grade_model.grade_logit_coefficients,
    "grade_confusion": grade_model.grade_confusion,
    "grade_roc": grade_model.grade_roc,
    "grade_roc_per_row": grade_model.grade_roc_per_row,
    "grade_lift_table": grade_model.grade_lift_table,
    "loan_risk_rank": grade_model.loan_risk_rank,
    "beta_posterior_by_grade": curves.beta_posterior_by_grade,
    "history_with_latest": history.history_with_latest,
    "roll_rate_report": history.roll_rate_report,
    "roll_rates_by_loan": history.roll_rates_by_loan,
    "status_transition_matrix": history.status_transition_matrix,
    "vintage_charge_off_curves": history.vintage_charge_off_curves,
    "loan_status_snapshot": history.loan_status_snapshot,
    "stream_history_snapshot": stream_history.stream_history_snapshot,
    "ingest_loan_history": ingest.ingest_loan_history,
    "ingest_loan_tape": ingest.ingest_loan_tape,
    "ingest_market_series": ingest.ingest_market_series,
    "series_ranges": market.series_ranges,
    "rescale_series": market.rescale_series,
    "series_returns": market.series_returns,
    "volatility_score": market.volatility_score,
    "volatility_signals": market.volatility_signals,
    "volatility_study": market.volatility_study,
    "volatility_trades": market.volatility_trades,
    "returns_by_year": market.returns_by_year,
    "order_tickets": orders.order_tickets,
    "stream_order_tickets": stream_orders.stream_order_tickets,
    "open_orders": orders.open_orders,
    "stream_open_orders": stream_orders.stream_open_orders,
    "reconcile_orders": orders.reconcile_orders,
    "next_order_ids": orders.next_order_ids,
    "order_gap_exponential": orders.order_gap_exponential,
    "route_messages": orders.route_messages,
    "stream_message_routing": stream_messages.stream_message_routing,
    "error_message_counts": orders.error_message_counts,
    "curve_grid": curves.curve_grid,
    "first_late_geometric": curves.first_late_geometric,
    "naive_bayes_model": screening.naive_bayes_model,
    "loan_screen": screening.loan_screen,
    "application_drift": validation.application_drift,
    "account_positions": positions.account_positions,
    "stream_volatility_signals": stream_market.stream_volatility_signals,
    "reconcile_tape_history": performance.reconcile_tape_history,
}


def test_every_reference_statement_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    got = JOBS[name](spark, data_dir)
    want = duckdb_rows(data_dir, reference_sql()[name])
    got_rows = [tuple(r) for r in got.collect()]
    assert_same_rows(got_rows, want)
