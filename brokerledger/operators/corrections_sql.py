"""SQL statements of what the correction jobs return (DuckDB), used as checks."""

CUTOFF = "DATE '2024-12-01'"


def _joined(kinds: str) -> str:
    return f"""
req AS (SELECT DISTINCT * FROM corrections WHERE status = 'PENDIENTE' AND kind IN ({kinds})),
j0 AS (SELECT r.txn_seq, r.kind, r.position_name AS req_position, r.new_position_name, r.old_rate,
              r.new_rate, r.new_compensation_date, r.new_receipt_type, r.new_receipt_type_label,
              t.order_id, t.line_number, t.sub_line_number, t.state, t.value, t.compensation_date,
              t.receipt_type, t.receipt_type_label,
              unnest(list_filter(t.assignments, lambda a: a.position_name = r.position_name)) AS a
       FROM req r JOIN txns t ON t.txn_seq = r.txn_seq),
j AS (SELECT *, CAST(CASE WHEN coalesce(a.share, 0) = 0 THEN 1 ELSE a.share END AS DECIMAL(7,6)) AS share
      FROM j0)"""


def _digit(d: str) -> str:
    s = "CAST(sub_line_number AS VARCHAR)"
    return f"TRY_CAST(substr({s}, 1, 7) || '{d}' || substr({s}, 9) AS BIGINT)"


REVERSE_TRANSACTIONS_SQL = f"""
WITH {_joined("'-CRED'")}
SELECT txn_seq, order_id, line_number, {_digit('9')} AS sub_line_number,
       CASE state WHEN 'E' THEN 'AE' WHEN 'C' THEN 'AC' WHEN 'AC' THEN 'C' WHEN 'AE' THEN 'E' END AS state,
       CASE state WHEN 'E' THEN '12' WHEN 'C' THEN '60' WHEN 'AC' THEN '13' WHEN 'AE' THEN '15' END AS movement_type,
       CASE state WHEN 'E' THEN '23' WHEN 'C' THEN '21' WHEN 'AC' THEN '22' WHEN 'AE' THEN '21' END AS situation,
       value, req_position AS position_name, CAST(old_rate AS DECIMAL(6,4)) AS rate, share,
       new_compensation_date AS compensation_date, CAST(NULL AS DECIMAL(18,3)) AS min_premium,
       coalesce(receipt_type_label, '') || ' - ' || coalesce(new_receipt_type_label, '') || ' NEGATIVO' AS receipt_type_label
FROM j WHERE compensation_date < {CUTOFF} AND state IN ('E', 'C', 'AC', 'AE')
"""

REBOOK_CLOSED_PERIOD_SQL = f"""
WITH {_joined("'-CRED', '-TXN'")}
SELECT txn_seq, kind, order_id, line_number,
       CASE WHEN kind = '-CRED' THEN {_digit('8')} ELSE sub_line_number END AS sub_line_number,
       state, value, coalesce(new_position_name, req_position) AS position_name,
       CAST(new_rate AS DECIMAL(6,4)) AS rate, share, new_compensation_date AS compensation_date,
       CASE WHEN kind = '-CRED' THEN new_receipt_type ELSE receipt_type END AS receipt_type,
       CAST(NULL AS DECIMAL(18,3)) AS min_premium
FROM j WHERE compensation_date < {CUTOFF}
"""

REBOOK_OPEN_PERIOD_SQL = f"""
WITH {_joined("'-CRED', '-TXN'")}
SELECT txn_seq, kind, order_id, line_number, sub_line_number, state, value,
       coalesce(new_position_name, req_position) AS position_name,
       CAST(new_rate AS DECIMAL(6,4)) AS rate, share, compensation_date, receipt_type,
       CAST(NULL AS DECIMAL(18,3)) AS min_premium
FROM j WHERE compensation_date >= {CUTOFF}
"""

ASSIGN_ORPHAN_TRANSACTIONS_SQL = """
WITH r AS (SELECT txn_seq, new_position_name, max(new_compensation_date) AS d FROM corrections
           WHERE kind = '-SINMED' AND status = 'PENDIENTE' GROUP BY ALL)
SELECT r.txn_seq, r.new_position_name AS position_name, CAST(1 AS DECIMAL(7,6)) AS share,
       CAST(t.min_premium AS DECIMAL(18,3)) AS min_premium, r.d AS compensation_date
FROM r JOIN txns t ON t.txn_seq = r.txn_seq
WHERE r.new_position_name IN (SELECT position_name FROM brokers)
"""
