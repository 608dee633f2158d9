"""Renewals of credit policies and bonds, on hand-made books."""

import datetime as dt

from brokerledger.operators import portfolio as pf

D = dt.date
BOOK = ("line string, modality string, policy_no long, product_id string, bond_no long, host_bond_no long, policy_year int, broker_code string, "
        "sub_code string, active int, effective_date date, start_date date, share_pct int, expiry_date date, end_date date")
MOVES = ("modality string, policy_no long, product_id string, bond_no long, host_bond_no long, policy_year int, movement_type int, "
         "effective_date date, expiry_date date, start_date date, end_date date, batchname string, line_no int")
YEAR = (D(2024, 1, 1), D(2024, 12, 31))


def book(spark, line, *rows):
    """Rows given as (policy, bond, year, broker, active, start)."""
    return spark.createDataFrame([(line, "100", p, "P", b, b, y, m, "0000", a, D(2023, 1, 1), s, 50, D(2023, 12, 31), D(2023, 12, 31))
                                  for p, b, y, m, a, s in rows], BOOK)


def renewals(spark, *rows):
    """Rows given as (policy, bond, year, line number)."""
    return spark.createDataFrame([("100", p, "P", b, b, y, pf.RENEWAL, *YEAR, *YEAR, "F", n) for p, b, y, n in rows], MOVES)


def told(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_credit_renewals(spark):
    jan, later = D(2023, 1, 1), D(2024, 3, 1)
    stored = book(spark, "CREDITO",
                  (1, None, 1, "0009", 1, jan), (1, None, 2, "0001", 1, jan), (1, None, 2, "0002", 1, later),  # only the latest year rolls
                  (2, None, 1, "0001", 1, jan), (2, None, 1, "0002", 2, jan),  # a pending transfer goes first
                  (3, None, 1, "0001", 1, jan), (3, None, 2, "0001", 0, jan),  # the latest year is void
                  (4, None, 1, "0001", 1, jan))  # no renewal
    got = pf.renew_credit_policies(renewals(spark, (1, None, 3, 1), (2, None, 2, 2), (3, None, 3, 3), (5, None, 2, 4)), stored)
    assert told(got, "policy_no", "policy_year", "broker_code", "from_policy_year", "action", "start_date", "end_date") == [
        (1, 3, "0001", 2, "insert", *YEAR), (1, 3, "0002", 2, "insert", later, D(2023, 12, 31)), (2, 2, "0002", 1, "activate", *YEAR)]


def test_bond_renewals(spark):
    jan = D(2023, 1, 1)
    stored = book(spark, "CAUCION", (1, 10, 0, "0001", 1, jan), (1, 11, 0, "0001", 1, jan), (2, 20, 0, "0001", 1, D(2023, 5, 1)))
    got = pf.renew_surety_bonds(renewals(spark, (1, 10, None, 1), (2, 20, None, 2)), stored)
    assert told(got, "policy_no", "bond_no", "policy_year", "action", "start_date", "end_date") == [(1, 10, 1, "insert", *YEAR)]
