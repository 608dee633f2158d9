from brokerledger.operators import reports
from brokerledger.plans import reporting
from tests.conftest import assert_same_rows


def test_broker_commission_by_month_matches_sql(spark, sf_dir, duck):
    df = reporting.broker_commission_by_month(spark, sf_dir)
    assert df.columns == ["position_name", "month", "unit", "broker_name", "country_id",
                          "commission", "credits", "transactions"]
    assert_same_rows(df, duck, reports.BROKER_COMMISSION_BY_MONTH_SQL)


def test_territory_commission_by_month_matches_sql(spark, sf_dir, duck):
    df = reporting.territory_commission_by_month(spark, sf_dir)
    assert_same_rows(df, duck, reports.TERRITORY_COMMISSION_BY_MONTH_SQL)


def test_unpaid_credits_matches_sql(spark, sf_dir, duck):
    df = reporting.unpaid_credits_by_broker(spark, sf_dir)
    assert_same_rows(df, duck, reports.UNPAID_CREDITS_BY_BROKER_SQL)
