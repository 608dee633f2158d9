import pytest

from brokerledger.operators import ingest
from brokerledger.operators import services as service_ops
from brokerledger.sources import Tables
from brokerledger.operators import services_sql as q
from brokerledger.plans import services
from tests.conftest import assert_same_rows, duck_over

CASES = [
    (services.service_commission_txns, q.SERVICE_COMMISSION_TXNS_SQL),
    (services.settlement_statement_run, q.SETTLEMENT_STATEMENT_SQL),
    (services.settlement_detail, q.SETTLEMENT_DETAIL_SQL),
    (services.instalment_load, q.INSTALMENT_LOAD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_services_match_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_services_match_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_over(odd_dir), sql)


def test_statement_detail_sums_to_header(spark, sf_dir):
    from pyspark.sql import functions as F
    header = services.settlement_statement_run(spark, sf_dir)
    detail = services.settlement_detail(spark, sf_dir)
    sums = detail.groupBy("statement_id").agg(F.sum("collected").alias("c"), F.count("*").alias("n"))
    joined = header.join(sums, "statement_id", "full_outer")
    bad = joined.where(~F.coalesce((F.col("c") == F.col("collected")) & (F.col("n") == F.col("lines")),
                                   F.lit(False)) & F.col("collected").isNotNull())
    assert bad.count() == 0


def test_repeated_lines_keep_their_number_in_the_detail_view(spark, odd_dir):
    t = Tables(spark, odd_dir)
    txns = service_ops.service_transactions(ingest.parse_service_records(t.commission_records), t.brokers)
    lines = service_ops.settlement_detail(txns, t.classifiers, t.portfolio).count()
    assert service_ops.settlement_detail_rows(txns, t.classifiers, t.portfolio, t.brokers).count() == lines
