"""SQL statements of what the service-commission and instalment jobs return (DuckDB)."""

from brokerledger.operators.ingest_sql import SERVICE_COMMISSION_LOAD_SQL

LIVE = "remove_date = DATE '2200-01-01' AND is_last"

SERVICE_TXNS_CTE = f"""
rec AS ({SERVICE_COMMISSION_LOAD_SQL}),
owner AS (SELECT position_name, country_id FROM (
            SELECT *, row_number() OVER (PARTITION BY position_name ORDER BY position_seq) AS rn FROM brokers)
          WHERE rn = 1),
tx AS (
  SELECT r.*, r.idmediador || '-' || r.idsubclave AS position_name,
         CAST(CASE WHEN o.country_id IN (116, 151) AND o.country_id <> r.idpais THEN o.country_id
                   ELSE r.idpais END AS INTEGER) AS country,
         row_number() OVER (PARTITION BY r.batchname, r.num_poliza ORDER BY r.line_no) AS seq
  FROM rec r LEFT JOIN owner o ON o.position_name = r.idmediador || '-' || r.idsubclave
  WHERE r.tipo_comision IN ('014', '015') AND r.tipo_mvto IN (2, 3))
"""

SERVICE_COMMISSION_TXNS_SQL = f"""
WITH {SERVICE_TXNS_CTE}
SELECT batchname, line_no, num_poliza AS order_id, TRY_CAST(mes_cierre AS BIGINT) AS line_number,
       TRY_CAST(CAST(tipo_mvto AS VARCHAR) || CAST(num_mvto AS VARCHAR) || tipo_comision || lpad(CAST(seq AS VARCHAR), 3, '0') AS BIGINT) AS sub_line_number,
       CASE WHEN tipo_mvto = 3 THEN 'AC' ELSE 'C' END AS state,
       CAST(importe_cobrada AS DECIMAL(18,3)) AS value, 'EUR' AS unit, position_name,
       CAST(1 AS DECIMAL(7,6)) AS share, country
FROM tx
"""

STATEMENT_ROWS_CTE = f"""
{SERVICE_TXNS_CTE},
srows AS (
  SELECT tx.*, c.attr3 AS entity, cur.attr1 AS currency, tx.mes_cierre AS month
  FROM tx
  LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COMPANY') c
         ON c.attr1 = tx.compania AND c.attr2 = CAST(tx.country AS VARCHAR)
  LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'CURRENCY') cur
         ON cur.item_id = CAST(tx.iddivisa AS VARCHAR))
"""

STATEMENT_ID = ("CAST(('0x' || substr(md5(concat_ws('|', coalesce(position_name, '\\N'), "
                "coalesce(CAST(country AS VARCHAR), '\\N'), coalesce(entity, '\\N'), "
                "coalesce(month, '\\N'), coalesce(batchname, '\\N'), coalesce(currency, '\\N'))), 1, 15)) AS BIGINT)")

SETTLEMENT_STATEMENT_SQL = f"""
WITH {STATEMENT_ROWS_CTE},
names AS (SELECT position_name, concat_ws(' ', first_name, last_name) AS broker_name FROM (
            SELECT *, row_number() OVER (PARTITION BY position_name ORDER BY position_seq) AS rn FROM brokers)
          WHERE rn = 1),
periods AS (SELECT strftime(start_date, '%Y%m') AS m, min(TRY_CAST(item_id AS BIGINT)) AS period_seq
            FROM classifiers WHERE {LIVE} AND category = 'PERIOD' AND attr1 = 'Main Monthly Calendar'
              AND strftime(start_date, '%Y%m') = strftime(end_date, '%Y%m') GROUP BY 1),
h AS (SELECT position_name, country, entity, month, batchname, currency,
             CAST(sum(importe_cobrada) AS DECIMAL(18,3)) AS collected,
             CAST(sum(importe_com_cobrada) AS DECIMAL(18,3)) AS commission, count(*) AS lines
      FROM srows GROUP BY ALL)
SELECT h.position_name, n.broker_name, h.country, h.entity, h.month, h.batchname, h.currency,
       h.collected, h.commission, h.lines,
       last_day(CAST(try_strptime(h.month || '01', '%Y%m%d') AS DATE)) AS statement_date,
       p.period_seq, {STATEMENT_ID.replace('position_name', 'h.position_name').replace('batchname', 'h.batchname')} AS statement_id
FROM h LEFT JOIN names n ON n.position_name = h.position_name
LEFT JOIN periods p ON p.m = h.month AND regexp_full_match(h.month, '[0-9]{{6}}')
"""

SETTLEMENT_DETAIL_SQL = f"""
WITH {STATEMENT_ROWS_CTE},
holders AS (SELECT modality, policy_no, holder_name AS holder FROM (
              SELECT *, row_number() OVER (PARTITION BY modality, policy_no
                                           ORDER BY modified_at DESC NULLS LAST, holder_name DESC NULLS LAST) AS rn
              FROM portfolio) WHERE rn = 1)
SELECT s.batchname, s.line_no, {STATEMENT_ID.replace('position_name', 's.position_name').replace('batchname', 's.batchname')} AS statement_id,
       s.position_name, substr(s.num_poliza, 1, 3) AS modality, substr(s.num_poliza, 4, 8) AS policy,
       h.holder,
       CASE TRY_CAST(s.tipo_comision AS INTEGER) WHEN 1 THEN 'EMISIÓN' WHEN 2 THEN 'RENOVACIÓN'
            WHEN 3 THEN 'PRESENTACIÓN' ELSE 'Desconocido' END AS commission_label,
       CASE s.tipo_mvto WHEN 1 THEN 'Emisión automática' WHEN 2 THEN 'Cobro automático'
            WHEN 3 THEN 'Anulación cobro automático' WHEN 4 THEN 'Anulación emisión automática'
            WHEN 5 THEN 'Emisión manual' WHEN 6 THEN 'Cobro manual' WHEN 7 THEN 'Anulación cobro manual'
            WHEN 8 THEN 'Anulación emisión manual' ELSE 'Desconocido' END AS movement_label,
       CAST(s.importe_cobrada AS DECIMAL(18,3)) AS collected,
       CAST(s.importe_com_cobrada AS DECIMAL(18,3)) AS commission,
       last_day(CAST(try_strptime(s.mes_cierre || '01', '%Y%m%d') AS DATE)) AS invoice_date
FROM srows s LEFT JOIN holders h
  ON h.modality = substr(s.num_poliza, 1, 3) AND h.policy_no = TRY_CAST(substr(s.num_poliza, 4, 8) AS BIGINT)
"""

INSTALMENT_LOAD_SQL = """
WITH due AS (
  SELECT * FROM instalments
  WHERE (status = 'PTE_PAGO' OR (status = 'PENDIENTE' AND concept_type IN ('PRESTAMO', 'EMBARGO')))
    AND CASE WHEN (concept_type = 'PRESTAMO' AND amount < 0) OR concept_type = 'EMBARGO'
             THEN scheduled_date <= DATE '2025-01-15'
             ELSE coalesce(actual_date <= DATE '2025-01-15', false) END),
ev AS (
  SELECT *, CASE WHEN concept_type = 'SUBVENCION' AND payment_type = 'fijo' THEN 'SUBF'
                 WHEN concept_type = 'SUBVENCION' AND payment_type = 'minimo_garantizado' THEN 'SUBC'
                 WHEN concept_type = 'PRESTAMO' AND amount >= 0 THEN 'PRESP'
                 WHEN concept_type = 'PRESTAMO' AND amount < 0 THEN 'PRESC'
                 WHEN concept_type = 'EMBARGO' THEN 'EMB'
                 WHEN concept_type = 'GASTO_DE_AGENCIA' THEN 'GA'
                 WHEN concept_type = 'MEDIOS_VINCULADOS_A_MEDIADORES' THEN 'MED'
                 WHEN concept_type = 'GESTION_DE_BENEFICIOS_SOCIALES' THEN 'BS' END AS event_type,
            coalesce(actual_date, DATE '2025-01-15') AS comp
  FROM due)
SELECT instalment_id, event_type, position_name, CAST(strftime(comp, '%Y%m') AS BIGINT) AS line_number,
       CAST(0 AS BIGINT) AS sub_line_number, CAST(0 AS DECIMAL(18,3)) AS value,
       CAST(amount AS DECIMAL(18,3)) AS amount, comp AS compensation_date,
       CASE WHEN event_type IN ('MED', 'BS') THEN start_date END AS start_date,
       CASE WHEN event_type IN ('MED', 'BS') THEN end_date END AS end_date
FROM ev WHERE event_type IS NOT NULL
"""
