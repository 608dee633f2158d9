import pytest

from brokerledger.operators import dimensions as dims
from brokerledger.plans import lookups
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (lookups.current_classifiers, dims.CURRENT_CLASSIFIERS_SQL),
    (lookups.with_currency, dims.WITH_CURRENCY_SQL),
    (lookups.with_country, dims.WITH_COUNTRY_SQL),
    (lookups.with_company, dims.WITH_COMPANY_SQL),
    (lookups.with_broker, dims.WITH_BROKER_SQL),
    (lookups.classify_risk, dims.CLASSIFY_RISK_SQL),
    (lookups.period_context, dims.PERIOD_CONTEXT_SQL),
    (lookups.with_period, dims.WITH_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lookup_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lookup_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_over(odd_dir), sql)
