"""Booking checks: the same rows as their SQL statements, and small made-up cases."""

import datetime as dt
from decimal import Decimal as D

import pytest

from brokerledger.operators import bookings, bookings_sql
from brokerledger.plans import auditing
from tests.conftest import assert_same_rows, duck_over

DAY = dt.date
CHECKS = [(auditing.assignment_audit, bookings_sql.ASSIGNMENT_AUDIT_SQL),
          (auditing.uncommissioned_premium, bookings_sql.UNCOMMISSIONED_PREMIUM_SQL),
          (auditing.broker_book_changes, bookings_sql.BROKER_BOOK_CHANGES_SQL)]
TXN = ("txn_seq bigint, batch_name string, order_id string, line_number bigint, sub_line_number bigint, event_type string, "
       "policy_no string, movement_date date, compensation_date date, unit string, state string, value decimal(18,3), "
       "assignments array<struct<position_name string, share decimal(7,6)>>")
HELD = "modality string, policy_no bigint, broker_code string, sub_code string, share_pct decimal(5,2), start_date date, end_date date, active int"


def txn(seq, assignments, order="10000000007000001", policy="7", value="1000", day=DAY(2024, 5, 1)):
    booked = None if assignments is None else [(p, None if s is None else D(s)) for p, s in assignments]
    return (seq, "f1", order, 202405, 1, "REC_PRIMA", policy, day, day, "EUR", "E", D(value), booked)


def credit_rows(spark, *rows):
    return spark.createDataFrame(rows, "txn_seq bigint, position_name string, name string")


def got(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("check, sql", CHECKS, ids=lambda c: getattr(c, "__name__", ""))
def test_same_rows_as_sql(spark, request, folder, check, sql):
    base = request.getfixturevalue(folder)
    result = check(spark, base)
    assert result.count() > 0
    assert_same_rows(result, duck_over(base), sql)


def test_differences_name_the_request_that_mends_them(spark):
    year = (DAY(2024, 1, 1), DAY(2024, 12, 31), 1)
    portfolio = spark.createDataFrame(
        [("100", 7, "A", "0", D(60), *year), ("100", 7, "B", "0", D(40), *year), ("100", 7, "B", "0", D(30), *year),
         ("100", 8, "A", "0", None, *year), ("100", 9, "A", "0", D(100), DAY(2024, 1, 1), DAY(2024, 12, 31), 0)], HELD)
    txns = spark.createDataFrame(
        [txn(1, [("A-0", "0.6"), ("B-0", "0.4"), ("B-0", "0.1")]), txn(2, [("A-0", "0.5"), ("C-0", "0.4")]),
         txn(3, None), txn(4, [("A-0", "0")], policy="8"), txn(5, [("A-0", "1")], policy="9"),
         txn(6, [(None, "1")], policy="X"), txn(7, [("C-0", None)], policy="8"), txn(8, [("A-0", "1")], day=None)], TXN)
    audit = bookings.assignment_audit(txns, portfolio, credit_rows(spark, (2, "A-0", "x"), (2, "A-0", "y"), (None, "A-0", "x")))
    assert got(audit) == sorted([
        (2, "A-0", "WRONG_SHARE", "-CRED", D("0.500000"), D("0.600000")), (2, "B-0", "MISSING_BROKER", "-CRED", None, D("0.400000")),
        (2, "C-0", "WRONG_BROKER", "-CRED", D("0.400000"), None), (3, "A-0", "MISSING_BROKER", "-SINMED", None, D("0.600000")),
        (3, "B-0", "MISSING_BROKER", "-SINMED", None, D("0.400000")), (5, None, "NO_HOLDER", "-NOCAR", None, None),
        (6, None, "NO_HOLDER", "-NOCAR", None, None), (7, "A-0", "MISSING_BROKER", "-TXN", None, D("1.000000")),
        (7, "C-0", "WRONG_BROKER", "-TXN", D("1.000000"), None), (8, None, "NO_HOLDER", "-NOCAR", None, None)], key=str)


def test_a_credit_of_any_repeat_settles_the_premium(spark):
    txns = spark.createDataFrame(
        [txn(1, [("A-0", "0.6"), ("B-0", "0.4")]), txn(2, [("A-0", "0.6"), ("B-0", "0.4")]),
         txn(3, [("B-0", "0.5")], order="o3", value="-0.01"), txn(4, [("C-0", None), (None, "1")], order="o4"),
         txn(5, [], order="o5")], TXN)
    credits = credit_rows(spark, (1, "A-0", "CD_Comision_X"), (2, "B-0", "CD_comision_x"), (4, "B-0", "CD_Comision_X"))
    assert got(bookings.uncommissioned_premium(txns, credits)) == [
        ("B-0", "202405", "EUR", "E", 2, D("399.99")), ("C-0", "202405", "EUR", "E", 1, D("1000.00"))]


def test_a_policy_moves_between_books(spark):
    portfolio = spark.createDataFrame(
        [("1", 1, "A", "0", D(1), DAY(2022, 6, 1), DAY(2023, 1, 30), 1), ("1", 1, "B", "0", D(1), DAY(2023, 1, 31), DAY(2023, 2, 27), 1),
         ("1", 2, "A", "0", D(1), DAY(2023, 1, 31), DAY(2023, 2, 10), 1), ("1", 2, "A", "0", D(1), DAY(2023, 2, 11), DAY(9999, 12, 31), 1),
         ("1", 3, "A", "0", D(1), DAY(2023, 1, 1), DAY(2023, 1, 30), 1), ("1", 4, "A", "0", D(1), DAY(2022, 1, 1), DAY(2024, 1, 1), 2)], HELD)
    changes = bookings.broker_book_changes(portfolio, DAY(2023, 1, 1), DAY(2023, 3, 1))
    assert changes.columns[2:] == ["opening", "won", "taken_over", "lost", "passed_on", "closing"]
    assert got(changes) == [
        ("A-0", "202301", 1, 1, 0, 0, 1, 1), ("A-0", "202302", 1, 0, 0, 0, 0, 1), ("A-0", "202303", 1, 0, 0, 0, 0, 1),
        ("B-0", "202301", 0, 0, 1, 0, 0, 1), ("B-0", "202302", 1, 0, 0, 1, 0, 0)]
    with pytest.raises(ValueError):
        bookings.broker_book_changes(portfolio, DAY(2000, 1, 1), DAY(2023, 3, 1))
