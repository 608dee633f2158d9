import pytest

from brokerledger.operators import billing_sql, corrections_sql
from brokerledger.plans import billing, correcting
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (billing.payment_receipts, billing_sql.PAYMENT_RECEIPTS_SQL),
    (billing.trace_payment_credits, billing_sql.TRACE_PAYMENT_CREDITS_SQL),
    (billing.receipt_lines, billing_sql.RECEIPT_LINES_SQL),
    (billing.fallback_receipt_lines, billing_sql.FALLBACK_RECEIPT_LINES_SQL),
    (billing.mark_orders_settled, billing_sql.MARK_ORDERS_SETTLED_SQL),
    (billing.issue_invoices, billing_sql.ISSUE_INVOICES_SQL),
    (correcting.reverse_transactions, corrections_sql.REVERSE_TRANSACTIONS_SQL),
    (correcting.rebook_closed_period, corrections_sql.REBOOK_CLOSED_PERIOD_SQL),
    (correcting.rebook_open_period, corrections_sql.REBOOK_OPEN_PERIOD_SQL),
    (correcting.assign_orphan_transactions, corrections_sql.ASSIGN_ORPHAN_TRANSACTIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_over(odd_dir), sql)
