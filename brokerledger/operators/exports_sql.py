"""SQL statements of what the accounting and feed jobs return (DuckDB), used as checks."""

PERIOD = 2533274790395924
NAMES = ("'CD_SP_Comision_Emision', 'CD_SP_Comision_Renovacion', 'CD_PT_Comision_Emision', "
         "'CD_PT_Comision_Renovacion', 'CD_SP_Comision_Emision_USD', 'CD_SP_Comision_Renovacion_USD'")
LIVE = "remove_date = DATE '2200-01-01' AND is_last"


def _signed(pos: str, neg: str, amount: str) -> str:
    return (f"CAST(CASE WHEN state = '{pos}' THEN {amount} WHEN state = '{neg}' THEN -({amount}) "
            f"ELSE 0 END AS DECIMAL(18,3))")


COMMISSION_FACTS_SQL = f"""
WITH cr AS (SELECT credit_seq, txn_seq, position_name, value AS cval, applied_rate AS rate, name
            FROM credits WHERE period_seq = {PERIOD} AND name IN ({NAMES})),
j AS (SELECT cr.*, t.order_id, t.policy_no, t.value, t.state, t.compensation_date,
             t.policy_year_date, t.guarantee, t.risk_class, t.issue_date, t.movement_date,
             t.receipt_no, t.movement_no, t.movement_type, t.currency,
             TRY_CAST(t.fx_rate AS DECIMAL(20,10)) AS fx,
             list_filter(t.assignments, lambda a: a.position_name = cr.position_name)[1] AS a
      FROM cr JOIN txns t ON t.txn_seq = cr.txn_seq AND t.receipt_no IS NOT NULL),
m AS (SELECT *, CAST(round(value * coalesce(a.share, CAST(1 AS DECIMAL(7,6))), 2) AS DECIMAL(18,3)) AS premium FROM j),
f AS (
  SELECT credit_seq, position_name, a.channel AS channel, a.territory AS territory, rate,
         strftime(compensation_date, '%Y%m') AS month,
         (CASE WHEN substr(order_id, 1, 3) = '098' THEN '091' ELSE substr(order_id, 1, 3) END)
           || policy_no || strftime(policy_year_date, '%Y%m%d') AS pol_year,
         guarantee, risk_class, strftime(issue_date, '%Y%m') AS issue_month, movement_date, receipt_no,
         movement_no, movement_type,
         CASE WHEN name LIKE '%Emision%' THEN 1 WHEN name LIKE '%Renovacion%' THEN 2 END AS commission_kind,
         currency,
         {_signed('E', 'AE', 'premium')} AS premium_issued,
         {_signed('E', 'AE', 'cval')} AS commission_issued,
         {_signed('C', 'AC', 'premium')} AS premium_collected,
         {_signed('C', 'AC', 'cval')} AS commission_collected, fx
  FROM m)
SELECT * EXCLUDE (fx),
       CAST(round(premium_issued * fx, 3) AS DECIMAL(18,3)) AS premium_issued_fx,
       CAST(round(commission_issued * fx, 3) AS DECIMAL(18,3)) AS commission_issued_fx,
       CAST(round(premium_collected * fx, 3) AS DECIMAL(18,3)) AS premium_collected_fx,
       CAST(round(commission_collected * fx, 3) AS DECIMAL(18,3)) AS commission_collected_fx
FROM f
"""

KEYS = ("pol_year, guarantee, risk_class, issue_month, movement_date, receipt_no, movement_no, "
        "movement_type, commission_kind")

CO_BROKER_STATS_SQL = f"""
WITH facts AS ({COMMISSION_FACTS_SQL})
SELECT {KEYS}, min(channel) AS min_channel, max(channel) AS max_channel, min(rate) AS min_rate,
       max(rate) AS max_rate, min(position_name) AS min_position, max(position_name) AS max_position,
       count(DISTINCT position_name) AS brokers
FROM facts GROUP BY {KEYS}
"""

ATTRIBUTE_PREMIUM_SQL = f"""
WITH facts AS ({COMMISSION_FACTS_SQL}), stats AS ({CO_BROKER_STATS_SQL}),
j AS (
  SELECT f.*, s.brokers, s.min_rate, s.max_rate, s.min_channel, s.max_channel, s.min_position
  FROM facts f LEFT JOIN stats s
    ON f.pol_year = s.pol_year AND f.guarantee = s.guarantee AND f.risk_class = s.risk_class
   AND f.issue_month IS NOT DISTINCT FROM s.issue_month AND f.movement_date = s.movement_date
   AND f.receipt_no IS NOT DISTINCT FROM s.receipt_no AND f.movement_no = s.movement_no
   AND f.movement_type = s.movement_type AND f.commission_kind = s.commission_kind),
k AS (
  SELECT *, (brokers IS NOT NULL AND brokers >= 2) AND NOT coalesce(
      (rate = max_rate AND max_rate <> min_rate)
      OR (max_rate = min_rate AND ((min_channel <> max_channel AND channel = max_channel)
                                   OR (min_channel = max_channel AND position_name = min_position))),
      false) AS zero
  FROM j)
SELECT credit_seq, position_name, channel, territory, rate, month, pol_year, guarantee, risk_class,
       issue_month, movement_date, receipt_no, movement_no, movement_type, commission_kind, currency,
       CASE WHEN zero THEN CAST(0 AS DECIMAL(18,3)) ELSE premium_issued END AS premium_issued,
       commission_issued,
       CASE WHEN zero THEN CAST(0 AS DECIMAL(18,3)) ELSE premium_collected END AS premium_collected,
       commission_collected,
       CASE WHEN zero THEN CAST(0 AS DECIMAL(18,3)) ELSE premium_issued_fx END AS premium_issued_fx,
       commission_issued_fx,
       CASE WHEN zero THEN CAST(0 AS DECIMAL(18,3)) ELSE premium_collected_fx END AS premium_collected_fx,
       commission_collected_fx
FROM k
"""

DIRECT_CHANNEL_OFFSETS_SQL = f"""
WITH a AS ({ATTRIBUTE_PREMIUM_SQL})
SELECT *, false AS mirror FROM a
UNION ALL
SELECT credit_seq, '0000-0000', '1', 0, rate, month, pol_year, guarantee, risk_class, issue_month,
       movement_date, receipt_no, movement_no, movement_type, commission_kind, currency,
       -premium_issued, CAST(0 AS DECIMAL(18,3)), -premium_collected, CAST(0 AS DECIMAL(18,3)),
       -premium_issued_fx, CAST(0 AS DECIMAL(18,3)), -premium_collected_fx, CAST(0 AS DECIMAL(18,3)),
       true
FROM a
"""

ACCOUNTING_ENTRIES_SQL = f"""
SELECT c.credit_seq, c.period_seq, c.position_seq, c.position_name, c.order_id, t.product_id,
       t.line_number, t.sub_line_number, co.attr3 AS entity, ct.attr1 AS country_iso,
       strftime(c.compensation_date, '%Y%m%d') AS accounting_date, t.movement_type,
       CASE WHEN t.situation IN ('12', '22') THEN 'X' ELSE 'Y' END AS status,
       CASE WHEN c.value > 0 THEN 'P' ELSE 'E' END AS premium_indicator,
       t.risk_code AS risk, b.nature AS person_type, b.channel AS broker_type,
       substr(c.order_id, 1, 3) AS modality, lpad(t.policy_no, 8, '0') AS policy,
       lpad(coalesce(t.receipt_no, '0'), 6, '0') AS receipt, c.unit AS currency,
       CAST(c.value AS DECIMAL(18,3)) AS amount, b.host_id AS subject_code, b.tax_id
FROM credits c JOIN txns t ON t.txn_seq = c.txn_seq
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COMPANY') co
       ON co.attr1 = t.company AND co.attr2 = t.country
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COUNTRY') ct ON ct.item_id = t.country
LEFT JOIN brokers b ON b.position_seq = c.position_seq
WHERE c.period_seq = {PERIOD} AND c.name IN ({NAMES}) AND c.value IS NOT NULL AND c.value <> 0
  AND t.movement_type IN ('12','13','15','21','55','60','61','62','70')
  AND NOT coalesce(t.excluded_from_accounting, false)
"""
