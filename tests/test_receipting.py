import pytest

from brokerledger.operators import receipts_sql as q
from brokerledger.plans import receipting
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (receipting.latest_receipt_state, q.LATEST_RECEIPT_STATE_SQL),
    (receipting.classify_receipt_events, q.CLASSIFY_RECEIPT_EVENTS_SQL),
    (receipting.release_early_collections, q.RELEASE_EARLY_COLLECTIONS_SQL),
    (receipting.receipt_orders, q.RECEIPT_ORDERS_SQL),
    (receipting.dedupe_transactions, q.DEDUPE_TRANSACTIONS_SQL),
    (receipting.select_replay_movements, q.SELECT_REPLAY_MOVEMENTS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_receipting_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_receipting_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_over(odd_dir), sql)
