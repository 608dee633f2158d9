"""Enrichment from the code tables and broker positions.

Every lookup is a left join against a live, bounded code table (broadcast),
so facts keep their partitioning and a miss keeps the fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.functions.classifiers import MAIN_CALENDAR, live
from brokerledger.functions.lookups import dimension
from brokerledger.functions.parse import OPEN_END, digits_int, month_start, yyyymm

CLASSIFIER_COLUMNS = ["category", "item_id", "name", "attr1", "attr2", "attr3", "attr4",
                      "attr5", "num1", "num2", "flag1", "flag2", "start_date", "end_date"]


def current_classifiers(classifiers: DataFrame) -> DataFrame:
    """The live, latest version of every code-table entry."""
    return live(classifiers).select(*CLASSIFIER_COLUMNS)


def with_currency(rows: DataFrame, classifiers: DataFrame,
                  id_col: str = "currency", iso_col: str = "unit") -> DataFrame:
    """Resolve a currency by id, else by ISO code.

    Adds ``currency_id``, ``iso`` and ``name``.  A miss echoes the input used
    and sets the other two to ``''``; no input at all gives NULLs.
    """
    cur = live(classifiers, "CURRENCY")
    by_id = dimension(cur.select(F.col("item_id").alias("_id_item"),
                                 F.col("attr1").alias("_id_iso"),
                                 F.col("name").alias("_id_name"))
                      .dropDuplicates(["_id_item"]))
    by_iso = dimension(cur.select(F.col("item_id").alias("_iso_item"),
                                  F.col("attr1").alias("_iso_iso"),
                                  F.col("name").alias("_iso_name"))
                       .dropDuplicates(["_iso_iso"]))
    has_id = F.col(id_col).isNotNull()
    has_iso = F.col(iso_col).isNotNull()
    joined = (rows
              .join(by_id, has_id & (F.col(id_col) == F.col("_id_item")), "left")
              .join(by_iso, ~has_id & (F.col(iso_col) == F.col("_iso_iso")), "left"))
    hit_id = F.col("_id_item").isNotNull()
    hit_iso = F.col("_iso_item").isNotNull()
    currency_id = (F.when(has_id, F.col(id_col))
                   .when(hit_iso, F.col("_iso_item"))
                   .when(has_iso, F.lit("")))
    iso = (F.when(hit_id, F.col("_id_iso"))
           .when(has_id, F.lit(""))
           .when(has_iso, F.col(iso_col)))
    name = (F.when(hit_id, F.col("_id_name"))
            .when(hit_iso, F.col("_iso_name"))
            .when(has_id | has_iso, F.lit("")))
    return (joined.withColumns({"currency_id": currency_id, "iso": iso, "name": name})
                  .drop("_id_item", "_id_iso", "_id_name", "_iso_item", "_iso_iso", "_iso_name"))


def with_country(brokers: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Country ISO code and name, and business unit defaulting to Spain (1)."""
    countries = dimension(live(classifiers, "COUNTRY")
                          .select(F.col("item_id").alias("_c_id"),
                                  F.col("attr1").alias("iso"),
                                  F.col("name").alias("country_name"))
                          .dropDuplicates(["_c_id"]))
    units = dimension(live(classifiers, "BUSINESS_UNIT")
                      .select(F.col("item_id").alias("_u_id"),
                              F.col("name").alias("_u_name"))
                      .dropDuplicates(["_u_id"]))
    joined = (brokers
              .join(countries, F.col("country_id").cast("string") == F.col("_c_id"), "left")
              .join(units, F.col("business_unit").cast("string") == F.col("_u_id"), "left"))
    hit = F.col("_u_id").isNotNull()
    return (joined
            .withColumn("unit_id", F.when(hit, F.col("business_unit")).otherwise(F.lit(1)).cast("int"))
            .withColumn("unit_name", F.when(hit, F.col("_u_name")).otherwise(F.lit("Spain")))
            .drop("_c_id", "_u_id", "_u_name"))


def company_entities(classifiers: DataFrame) -> DataFrame:
    """(source company, country id) → accounting entity, from live COMPANY codes."""
    return (live(classifiers, "COMPANY")
            .select(F.col("attr1").alias("_company"), F.col("attr2").alias("_country"),
                    F.col("attr3").alias("entity"))
            .dropDuplicates(["_company", "_country"]))


def with_company(rows: DataFrame, classifiers: DataFrame,
                 company_col: str = "company", country_col: str = "country") -> DataFrame:
    """Accounting entity of (source company, country), NULL on a miss."""
    ent = dimension(company_entities(classifiers))
    cond = ((F.col(company_col).cast("string") == F.col("_company")) &
            (F.col(country_col).cast("string") == F.col("_country")))
    return rows.join(ent, cond, "left").drop("_company", "_country")


def _none_submodality(c) -> F.Column:
    return F.when(c.isNull() | (c == "") | (c == "0"), F.lit("none")).otherwise(c)


def product_catalogue(classifiers: DataFrame) -> DataFrame:
    """Live products grouped by (modality, unit, sub-modality) with their patterns."""
    products = live(classifiers, "PRODUCT")
    return (products
            .select(F.col("attr2").alias("_p_modality"),
                    F.col("attr5").alias("_p_unit"),
                    _none_submodality(F.col("attr3")).alias("_p_sub"),
                    F.struct(F.col("attr4").alias("pattern"),
                             F.col("item_id").alias("product_id"),
                             F.col("name").alias("product_name"),
                             F.col("attr1").alias("line"),
                             F.col("num1").alias("num1"), F.col("num2").alias("num2"),
                             F.col("flag1").alias("flag1"), F.col("flag2").alias("flag2"))
                    .alias("_p"))
            .groupBy("_p_modality", "_p_unit", "_p_sub")
            .agg(F.collect_list("_p").alias("_candidates")))


PRODUCT_FIELDS = ["product_id", "product_name", "line", "issue_rate", "renewal_rate",
                  "flag1", "flag2"]


def with_product(rows: DataFrame, classifiers: DataFrame, modality: str = "modality",
                 policy: str = "policy_no", sub_modality: str | None = "sub_modality",
                 unit=None) -> DataFrame:
    """Resolve the product from modality, unit, sub-modality and policy pattern.

    ``unit`` is a Column for the business unit (default: 2 for Portugal, 151,
    else 1).  A product's optional pattern is a regular expression searched
    in the policy number written with 8 digits.  Two matching products for
    one row stop the job; a miss gives the modality as product and line
    ``CREDITO``; a blank modality gives NULLs.
    """
    if unit is None:
        unit = F.when(F.col("country_id") == 151, F.lit(2)).otherwise(F.lit(1))
    sub = F.lit(None).cast("string") if sub_modality is None else F.col(sub_modality)
    cat = dimension(product_catalogue(classifiers))
    keyed = rows.withColumns({
        "_r_modality": F.col(modality),
        "_r_unit": unit.cast("string"),
        "_r_sub": _none_submodality(sub),
        "_r_policy8": F.when(F.col(policy).try_cast("bigint").isNotNull(),
                               F.format_string("%08d", F.col(policy).try_cast("bigint"))),
    })
    joined = keyed.join(cat, (F.col("_r_modality") == F.col("_p_modality")) &
                        (F.col("_r_unit") == F.col("_p_unit")) &
                        (F.col("_r_sub") == F.col("_p_sub")), "left")
    matches = F.filter(F.coalesce(F.col("_candidates"), F.array()),
                       lambda p: p["pattern"].isNull() |
                       F.regexp_like(F.coalesce(F.col("_r_policy8"), F.lit("")), p["pattern"]))
    joined = joined.withColumn("_matches", matches)
    hit = F.col("_matches")[0]
    blank = F.col(modality).isNull() | (F.trim(F.col(modality)) == "")
    found = F.size("_matches") >= 1
    checked = F.when(F.size("_matches") > 1,
                     F.raise_error(F.concat(F.lit("ambiguous product for modality "),
                                            F.col(modality)))).otherwise(F.lit(None))
    no_rate = F.coalesce(hit["flag2"], F.lit(True))
    out = joined.withColumns({
        "_check": checked,
        "product_id": F.when(blank, None).when(found, hit["product_id"]).otherwise(F.col(modality)),
        "product_name": F.when(blank, None).when(found, hit["product_name"]).otherwise(F.col(modality)),
        "line": F.when(blank, None).when(found, hit["line"]).otherwise(F.lit("CREDITO")),
        "issue_rate": F.when(~blank & found & ~no_rate, hit["num1"]),
        "renewal_rate": F.when(~blank & found & ~no_rate, hit["num2"]),
        "flag1": F.when(~blank & found, hit["flag1"]),
        "flag2": F.when(~blank & found, hit["flag2"]),
    })
    out = out.where(F.col("_check").isNull())
    return out.drop("_r_modality", "_r_unit", "_r_sub", "_r_policy8", "_p_modality", "_p_unit",
                    "_p_sub", "_candidates", "_matches", "_check")


def broker_positions(brokers: DataFrame) -> DataFrame:
    """Live broker positions, one per (code, sub-code): the lowest position_seq."""
    current = brokers.where(F.col("remove_date") == F.lit(OPEN_END))
    best = F.min_by(F.struct("position_seq", "position_name", "host_id", "channel", "territory",
                             "business_unit"), F.col("position_seq"))
    return (current.groupBy("broker_code", "sub_code").agg(best.alias("_b"))
            .select("broker_code", "sub_code", "_b.*"))


def with_broker(rows: DataFrame, brokers: DataFrame) -> DataFrame:
    """Position, host id, channel, territory and unit of each (code, sub-code)."""
    return rows.join(dimension(broker_positions(brokers)), ["broker_code", "sub_code"], "left")


def risk_codes(modality, risk_code) -> tuple:
    """Guarantee code and risk class decoded from a 7-digit risk code.

    ``'0' + risk_code`` splits into cover, guarantee, risk and scope (2 digits
    each).  Below modality 341: (guarantee, risk) (1,1)→1, (1,2)→2, (2,1)→4,
    (2,2)→5, guarantee 4→3 and 24→24.  From 341: guarantee 1 with (risk,
    scope) (1,1)→6, (1,2)→7, (2,2)→2.  Risk class: cover 1→1, 2 or 3→2.
    """
    code = F.when(risk_code.rlike("^[0-9]+$"), F.concat(F.lit("0"), risk_code))
    cover = F.substring(code, 1, 2).try_cast("int")
    guarantee = F.substring(code, 3, 2).try_cast("int")
    risk = F.substring(code, 5, 2).try_cast("int")
    scope = F.substring(code, 7, 2).try_cast("int")
    low = (F.when((guarantee == 1) & (risk == 1), 1)
           .when((guarantee == 1) & (risk == 2), 2)
           .when((guarantee == 2) & (risk == 1), 4)
           .when((guarantee == 2) & (risk == 2), 5)
           .when(guarantee == 4, 3)
           .when(guarantee == 24, 24))
    high = (F.when((guarantee == 1) & (risk == 1) & (scope == 1), 6)
            .when((guarantee == 1) & (risk == 1) & (scope == 2), 7)
            .when((guarantee == 1) & (risk == 2) & (scope == 2), 2))
    guarantee_code = F.when(modality < 341, low).when(modality >= 341, high).cast("int")
    risk_class = F.when(cover == 1, 1).when(cover.isin(2, 3), 2).cast("int")
    return guarantee_code, risk_class


def classify_risk(txns: DataFrame) -> DataFrame:
    modality = digits_int(F.substring("order_id", 1, 3))
    guarantee_code, risk_class = risk_codes(modality, F.col("risk_code"))
    return txns.select("txn_seq", "risk_code", guarantee_code.alias("guarantee_code"),
                       risk_class.alias("risk_class"))


def period_context(credits: DataFrame, classifiers: DataFrame) -> DataFrame:
    """Name, calendar and dates of every calculation period credits belong to."""
    periods = dimension(live(classifiers, "PERIOD")
                        .select(F.col("item_id").alias("_p_id"), F.col("name").alias("period_name"),
                                F.col("attr1").alias("calendar_name"), "start_date", "end_date")
                        .dropDuplicates(["_p_id"]))
    seqs = credits.select("period_seq").distinct()
    return (seqs.join(periods, F.col("period_seq").cast("string") == F.col("_p_id"), "left")
                .select("period_seq", "period_name", "calendar_name", "start_date", "end_date"))


def main_calendar_periods(classifiers: DataFrame) -> DataFrame:
    """Main-calendar periods that lie inside one month, keyed by that month."""
    return (live(classifiers, "PERIOD").where(F.col("attr1") == MAIN_CALENDAR)
            .where(yyyymm("start_date") == yyyymm("end_date"))
            .select(yyyymm("start_date").alias("_month"),
                    F.col("item_id").try_cast("bigint").alias("period_seq"))
            .groupBy("_month").agg(F.min("period_seq").alias("period_seq")))


def with_period(rows: DataFrame, classifiers: DataFrame, month_col: str = "mes_cierre") -> DataFrame:
    """The main-calendar period lying inside each row's closing month (yyyyMM)."""
    periods = dimension(main_calendar_periods(classifiers))
    valid = month_start(F.col(month_col)).isNotNull()
    return (rows.join(periods, valid & (F.col(month_col) == F.col("_month")), "left")
                .drop("_month"))


# SQL statements of the lookups, over tables registered under their names.
LIVE = "remove_date = DATE '2200-01-01' AND is_last"

CURRENT_CLASSIFIERS_SQL = f"""
SELECT category, item_id, name, attr1, attr2, attr3, attr4, attr5, num1, num2, flag1, flag2,
       start_date, end_date
FROM classifiers WHERE {LIVE}
"""

WITH_CURRENCY_SQL = f"""
WITH cur AS (SELECT item_id, attr1, name FROM classifiers WHERE {LIVE} AND category = 'CURRENCY')
SELECT t.txn_seq,
       CASE WHEN t.currency IS NOT NULL THEN t.currency
            WHEN i.item_id IS NOT NULL THEN i.item_id
            WHEN t.unit IS NOT NULL THEN '' END AS currency_id,
       CASE WHEN d.item_id IS NOT NULL THEN d.attr1
            WHEN t.currency IS NOT NULL THEN ''
            WHEN t.unit IS NOT NULL THEN t.unit END AS iso,
       CASE WHEN d.item_id IS NOT NULL THEN d.name
            WHEN i.item_id IS NOT NULL THEN i.name
            WHEN t.currency IS NOT NULL OR t.unit IS NOT NULL THEN '' END AS name
FROM txns t
LEFT JOIN cur d ON t.currency IS NOT NULL AND d.item_id = t.currency
LEFT JOIN cur i ON t.currency IS NULL AND i.attr1 = t.unit
"""

WITH_COUNTRY_SQL = f"""
SELECT b.position_seq, b.country_id, c.attr1 AS iso, c.name AS country_name,
       CASE WHEN u.item_id IS NULL THEN 1 ELSE b.business_unit END AS unit_id,
       CASE WHEN u.item_id IS NULL THEN 'Spain' ELSE u.name END AS unit_name
FROM brokers b
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COUNTRY') c
       ON c.item_id = CAST(b.country_id AS VARCHAR)
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'BUSINESS_UNIT') u
       ON u.item_id = CAST(b.business_unit AS VARCHAR)
"""

WITH_COMPANY_SQL = f"""
SELECT t.txn_seq, t.company, t.country, c.attr3 AS entity
FROM txns t
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COMPANY') c
       ON c.attr1 = t.company AND c.attr2 = t.country
"""

WITH_BROKER_SQL = """
WITH pairs AS (SELECT DISTINCT broker_code, sub_code FROM portfolio),
best AS (
  SELECT *, row_number() OVER (PARTITION BY broker_code, sub_code ORDER BY position_seq) AS rn
  FROM brokers WHERE remove_date = DATE '2200-01-01')
SELECT p.broker_code, p.sub_code, b.position_seq, b.position_name, b.host_id, b.channel,
       b.territory, b.business_unit
FROM pairs p LEFT JOIN best b
  ON b.rn = 1 AND b.broker_code = p.broker_code AND b.sub_code = p.sub_code
"""

CLASSIFY_RISK_SQL = """
WITH t AS (
  SELECT txn_seq, risk_code,
         TRY_CAST(CASE WHEN regexp_full_match(substr(order_id, 1, 3), '[0-9]+')
                       THEN substr(order_id, 1, 3) END AS INTEGER) AS modality,
         CASE WHEN regexp_full_match(risk_code, '[0-9]+') THEN '0' || risk_code END AS code
  FROM txns),
p AS (
  SELECT *, TRY_CAST(substr(code, 1, 2) AS INTEGER) AS cover,
         TRY_CAST(substr(code, 3, 2) AS INTEGER) AS g,
         TRY_CAST(substr(code, 5, 2) AS INTEGER) AS r,
         TRY_CAST(substr(code, 7, 2) AS INTEGER) AS s
  FROM t)
SELECT txn_seq, risk_code,
  CASE WHEN modality < 341 THEN
         CASE WHEN g = 1 AND r = 1 THEN 1 WHEN g = 1 AND r = 2 THEN 2
              WHEN g = 2 AND r = 1 THEN 4 WHEN g = 2 AND r = 2 THEN 5
              WHEN g = 4 THEN 3 WHEN g = 24 THEN 24 END
       WHEN modality >= 341 THEN
         CASE WHEN g = 1 AND r = 1 AND s = 1 THEN 6 WHEN g = 1 AND r = 1 AND s = 2 THEN 7
              WHEN g = 1 AND r = 2 AND s = 2 THEN 2 END
  END AS guarantee_code,
  CASE WHEN cover = 1 THEN 1 WHEN cover IN (2, 3) THEN 2 END AS risk_class
FROM p
"""

PERIOD_CONTEXT_SQL = f"""
SELECT s.period_seq, p.name AS period_name, p.attr1 AS calendar_name, p.start_date, p.end_date
FROM (SELECT DISTINCT period_seq FROM credits) s
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'PERIOD') p
       ON p.item_id = CAST(s.period_seq AS VARCHAR)
"""

WITH_PERIOD_SQL = f"""
WITH m AS (SELECT DISTINCT substr(record, 1, 6) AS mes_cierre FROM commission_records),
p AS (SELECT TRY_CAST(item_id AS BIGINT) AS seq, start_date, end_date FROM classifiers
      WHERE {LIVE} AND category = 'PERIOD' AND attr1 = 'Main Monthly Calendar'),
mm AS (SELECT mes_cierre,
              TRY_CAST(strptime(mes_cierre || '01', '%Y%m%d') AS DATE) AS first_day
       FROM m WHERE regexp_full_match(mes_cierre, '[0-9]{{6}}'))
SELECT m.mes_cierre,
       (SELECT min(p.seq) FROM p, mm
         WHERE mm.mes_cierre = m.mes_cierre AND mm.first_day IS NOT NULL
           AND p.start_date >= mm.first_day AND p.start_date <= last_day(mm.first_day)
           AND p.end_date >= mm.first_day AND p.end_date <= last_day(mm.first_day)) AS period_seq
FROM m
"""
