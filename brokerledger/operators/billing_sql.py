"""SQL statements of what the invoicing jobs return (DuckDB), used as checks."""

PERIOD = 2533274790395924
LIVE = "remove_date = DATE '2200-01-01' AND is_last"

RECEIPTS_CTE = f"""
rc AS (SELECT * EXCLUDE (rn) FROM (
         SELECT *, row_number() OVER (PARTITION BY payment_seq ORDER BY deposit_seq) AS rn FROM payments
         WHERE period_seq = {PERIOD} AND earning_code <> 'AJUSTE_MANUAL' AND deposit_unit = unit)
       WHERE rn = 1)
"""

ROUTE = """CASE WHEN b.country_id = 151 THEN 'V'
  WHEN e.entity IS NULL THEN ''
  WHEN e.entity IN ('CE01', 'CE14') AND coalesce(c.name = 'España', false) THEN
    coalesce(CASE WHEN b.payment_method = 1 THEN 'E'
                  WHEN b.payment_method = 2 AND NOT coalesce(c.flag1, false) THEN 'O'
                  WHEN b.payment_method = 2 AND coalesce(b.own_invoicing, false) THEN 'X'
                  WHEN b.payment_method = 2 THEN 'W' END, '')
  WHEN e.entity = 'CE03' AND coalesce(c.name = 'Portugal', false) THEN 'V'
  WHEN e.entity NOT IN ('CE01', 'CE14', 'CE03') THEN
    coalesce(CASE b.payment_method WHEN 1 THEN 'C' WHEN 2 THEN 'T' WHEN 3 THEN 'P' END, '')
  ELSE '' END"""

PAYMENT_RECEIPTS_SQL = f"""
WITH {RECEIPTS_CTE},
c AS (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COUNTRY'),
ent AS (SELECT attr1, min(item_id) AS entity FROM classifiers WHERE {LIVE} AND category = 'ENTITY' GROUP BY attr1),
j AS (SELECT rc.*, b.host_id, b.country_id, b.payment_method, b.own_invoicing,
             CASE WHEN substr(rc.deposit_name, 1, 1) = 'F' THEN '28' ELSE CAST(b.country_id AS VARCHAR) END AS ec
      FROM rc LEFT JOIN brokers b ON b.position_seq = rc.position_seq)
SELECT j.payment_seq, j.period_seq, j.position_name, j.deposit_seq,
       substr(j.deposit_name, 1, 1) || j.host_id AS vendor, e.entity,
       {ROUTE.replace('b.', 'j.')} AS route,
       '000' || ({ROUTE.replace('b.', 'j.')}) AS terms,
       j.value, j.unit, j.earning_code
FROM j LEFT JOIN ent e ON e.attr1 = j.ec
LEFT JOIN c ON c.item_id = CAST(j.country_id AS VARCHAR)
"""

TRACE_PAYMENT_CREDITS_SQL = """
SELECT p.payment_seq, p.deposit_seq, c.credit_seq, c.txn_seq, c.order_id, c.name AS credit_name,
       c.value AS credit_value, c.signed_amount
FROM payments p JOIN credits c ON c.deposit_seq = p.deposit_seq
"""

RECEIPT_LINES_SQL = f"""
WITH {RECEIPTS_CTE}, tr AS ({TRACE_PAYMENT_CREDITS_SQL}),
l AS (SELECT rc.payment_seq, tr.credit_seq, tr.txn_seq, tr.order_id,
             CASE WHEN rc.earning_code = 'SIN_PAGO' THEN rc.value
                  ELSE coalesce(tr.signed_amount, tr.credit_value) END AS amount
      FROM rc JOIN tr ON tr.payment_seq = rc.payment_seq AND tr.deposit_seq = rc.deposit_seq)
SELECT payment_seq, credit_seq, txn_seq, order_id,
       coalesce(TRY_CAST(CASE WHEN regexp_full_match(substr(order_id, 4, 8), '[0-9]+') THEN substr(order_id, 4, 8) END AS BIGINT), 0) AS policy,
       coalesce(TRY_CAST(CASE WHEN regexp_full_match(substr(order_id, 12, 6), '[0-9]+') THEN substr(order_id, 12, 6) END AS BIGINT), 0) AS receipt,
       CAST(amount AS DECIMAL(18,3)) AS amount
FROM l WHERE amount IS NULL OR amount <> 0
"""

FALLBACK_RECEIPT_LINES_SQL = f"""
WITH {RECEIPTS_CTE}, lines AS ({RECEIPT_LINES_SQL})
SELECT payment_seq, CAST(NULL AS BIGINT) AS credit_seq, CAST(value AS DECIMAL(18,3)) AS amount
FROM rc WHERE payment_seq NOT IN (SELECT payment_seq FROM lines)
"""

MARK_ORDERS_SETTLED_SQL = f"""
WITH lines AS ({RECEIPT_LINES_SQL})
SELECT DISTINCT order_id, true AS settled, DATE '2025-01-15' AS settled_date
FROM lines WHERE order_id IS NOT NULL
"""

ISSUE_INVOICES_SQL = f"""
WITH r AS ({PAYMENT_RECEIPTS_SQL}),
own AS (SELECT position_name, max(own_invoicing) AS own FROM brokers GROUP BY 1),
s AS (SELECT r.*, CASE WHEN r.earning_code = 'SIN_PAGO' THEN 'INFO'
                       WHEN coalesce(o.own, false) THEN 'PENDIENTE' ELSE 'ENVIADO' END AS status
      FROM r LEFT JOIN own o ON o.position_name = r.position_name),
n AS (SELECT *, CASE WHEN status = 'ENVIADO' THEN
                  row_number() OVER (PARTITION BY position_name, entity, status ORDER BY payment_seq) END AS k
      FROM s)
SELECT payment_seq, position_name, entity, status,
       CASE WHEN status = 'ENVIADO' THEN '25' || CASE WHEN entity = 'CE14' THEN '9' ELSE '0' END
                                           || lpad(CAST(k AS VARCHAR), 5, '0') END AS invoice_no,
       CASE WHEN status = 'ENVIADO' THEN CASE WHEN value >= 0 THEN 'KR' ELSE 'KG' END END AS doc_type,
       CASE WHEN status = 'ENVIADO' THEN CASE WHEN value >= 0 THEN '31' ELSE '21' END END AS doc_code
FROM n
"""
