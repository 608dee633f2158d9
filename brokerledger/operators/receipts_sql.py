"""SQL statements of what the premium-receipt jobs return (DuckDB), used as checks."""

from brokerledger.operators.ingest_sql import RECEIPT_FILE_LOAD_SQL

HISTORY = f"history AS ({RECEIPT_FILE_LOAD_SQL})"

LATEST_RECEIPT_STATE_SQL = f"""
WITH {HISTORY},
g AS (
  SELECT cod_operacion, cod_aval, num_recibo, num_mvto,
         max(tipo_mvto) AS tipo_mvto, max(situacion_recibo) AS situacion_recibo,
         max(fecha_datos) AS fecha_datos, max(fecha_mvto) AS fecha_mvto,
         max(fecha_efecto_anualidad) AS fecha_efecto_anualidad,
         max(importe_total_recibo) AS importe_total_recibo, max(importe_cobrado) AS importe_cobrado,
         max(iddivisa) AS iddivisa, max(idpais) AS idpais, max(cod_riesgo) AS cod_riesgo,
         min(num_recibo_real) AS num_recibo_real, max(batchname) AS batchname
  FROM history GROUP BY cod_operacion, cod_aval, num_recibo, num_mvto),
n AS (SELECT *, TRY_CAST(num_mvto AS DECIMAL(38,6)) AS num,
             max(TRY_CAST(num_mvto AS DECIMAL(38,6))) OVER (PARTITION BY cod_operacion, cod_aval, num_recibo) AS top
      FROM g)
SELECT cod_operacion, cod_aval, num_recibo, num_mvto, tipo_mvto, situacion_recibo, fecha_datos,
       fecha_mvto, fecha_efecto_anualidad, importe_total_recibo, importe_cobrado, iddivisa, idpais,
       cod_riesgo, num_recibo_real, batchname
FROM n WHERE num IS NOT DISTINCT FROM top
"""

CLASSIFY_RECEIPT_EVENTS_SQL = f"""
WITH {HISTORY}
SELECT batchname, cod_operacion, num_recibo, num_mvto, tipo_mvto, situacion_recibo,
  CASE tipo_mvto || '/' || situacion_recibo
    WHEN '15/21' THEN 'E' WHEN '15/22' THEN 'E' WHEN '21/21' THEN 'E' WHEN '51/21' THEN 'E'
    WHEN '70/21' THEN 'E' WHEN '13/22' THEN 'C' WHEN '12/23' THEN 'AE' WHEN '53/23' THEN 'AE'
    WHEN '55/23' THEN 'AE' WHEN '62/11' THEN 'AE' WHEN '16/24' THEN 'CP' WHEN '60/21' THEN 'AC'
  END AS state
FROM history
WHERE tipo_mvto || '/' || situacion_recibo IN
  ('15/21','15/22','21/21','51/21','70/21','13/22','12/23','53/23','55/23','62/11','16/24','60/21')
"""

RELEASE_EARLY_COLLECTIONS_SQL = f"""
WITH {HISTORY},
parked AS (SELECT *, row_number() OVER () AS pid FROM history
           WHERE tipo_mvto = '13' AND situacion_recibo = '12'),
issues AS (SELECT * FROM history WHERE tipo_mvto = '15' AND situacion_recibo = '22'),
pairs AS (
  SELECT p.batchname, p.cod_operacion, p.cod_riesgo, p.num_recibo, p.num_mvto,
         i.batchname AS release_batch, i.num_recibo AS i_recibo, i.fecha_datos AS i_date,
         i.fecha_efecto_anualidad AS i_year,
         row_number() OVER (PARTITION BY p.pid ORDER BY i.batchname, TRY_CAST(i.num_recibo AS DECIMAL(38,6)), i.num_recibo,
                                     TRY_CAST(i.num_mvto AS DECIMAL(38,6)), i.num_mvto, i.fecha_datos,
                                     i.fecha_efecto_anualidad) AS rn
  FROM parked p LEFT JOIN issues i
    ON i.cod_operacion = p.cod_operacion AND i.cod_riesgo = p.cod_riesgo AND i.batchname >= p.batchname)
SELECT batchname, cod_operacion, cod_riesgo, num_recibo, num_mvto,
       release_batch IS NOT NULL AS released, release_batch,
       CASE WHEN release_batch IS NOT NULL THEN cod_operacion || lpad(i_recibo, 6, '0') END AS order_id,
       i_date AS data_date, i_year AS policy_year_date,
       CASE WHEN release_batch IS NOT NULL THEN 'C' END AS state
FROM pairs WHERE rn = 1
"""

RECEIPT_ORDERS_SQL = f"""
WITH latest AS ({LATEST_RECEIPT_STATE_SQL}),
r AS (SELECT cod_operacion, num_recibo, max(iddivisa) AS cur_id FROM latest
      WHERE num_recibo IS NOT NULL GROUP BY ALL),
live AS (SELECT * FROM classifiers WHERE remove_date = DATE '2200-01-01' AND is_last),
k AS (SELECT cod_operacion || lpad(num_recibo, 6, '0') AS order_id, cod_operacion, num_recibo,
             substr(cod_operacion, 1, 3) AS modality, substr(cod_operacion, 4, 8) AS policy_no,
             cur_id FROM r),
m AS (SELECT k.order_id, p.item_id, p.name, p.attr1 FROM k JOIN live p
        ON p.category = 'PRODUCT' AND p.attr2 = k.modality AND p.attr5 = '1'
       AND coalesce(nullif(nullif(p.attr3, ''), '0'), 'none') = 'none'
       AND (p.attr4 IS NULL OR regexp_matches(lpad(CAST(TRY_CAST(k.policy_no AS BIGINT) AS VARCHAR), 8, '0'), p.attr4)))
SELECT k.order_id, k.cod_operacion, k.num_recibo, k.modality, k.policy_no,
       CASE WHEN trim(coalesce(k.modality, '')) = '' THEN NULL ELSE coalesce(m.item_id, k.modality) END AS product_id,
       CASE WHEN trim(coalesce(k.modality, '')) = '' THEN NULL ELSE coalesce(m.name, k.modality) END AS product_name,
       CASE WHEN trim(coalesce(k.modality, '')) = '' THEN NULL ELSE coalesce(m.attr1, 'CREDITO') END AS line,
       CASE WHEN c.item_id IS NOT NULL THEN c.attr1 ELSE k.cur_id END AS currency
FROM k LEFT JOIN m USING (order_id)
LEFT JOIN live c ON c.category = 'CURRENCY' AND c.item_id = k.cur_id
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT txn_seq, batch_name, order_id, line_number, sub_line_number, event_type, value, state
FROM (SELECT *, row_number() OVER (PARTITION BY batch_name, order_id, line_number, sub_line_number,
                                                event_type ORDER BY txn_seq DESC) AS rn FROM txns)
WHERE rn = 1
"""

SELECT_REPLAY_MOVEMENTS_SQL = f"""
WITH {HISTORY}
SELECT batchname, cod_operacion, num_recibo, num_mvto, tipo_mvto, situacion_recibo
FROM history
WHERE cod_operacion || lpad(num_recibo, 6, '0') IN
  (SELECT order_id FROM corrections WHERE kind = '-NOCAR' AND status = 'PENDIENTE')
"""

STAGE_RECEIPTS_SQL = f"""
WITH {HISTORY},
numbered AS (SELECT *, row_number() OVER () AS id FROM history),
events AS (SELECT DISTINCT tipo_mvto, situacion_recibo, state FROM ({CLASSIFY_RECEIPT_EVENTS_SQL})),
issues AS (SELECT * FROM numbered WHERE tipo_mvto = '15' AND situacion_recibo = '22'),
released AS (
  SELECT p.id, i.batchname, i.num_recibo,
         row_number() OVER (PARTITION BY p.id ORDER BY i.batchname, TRY_CAST(i.num_recibo AS DECIMAL(38,6)), i.num_recibo,
                                     TRY_CAST(i.num_mvto AS DECIMAL(38,6)), i.num_mvto) AS rn
  FROM numbered p JOIN issues i
    ON i.cod_operacion = p.cod_operacion AND i.cod_riesgo = p.cod_riesgo AND i.batchname >= p.batchname
  WHERE p.tipo_mvto = '13' AND p.situacion_recibo = '12'),
staged AS (
  SELECT n.id, coalesce(r.batchname, n.batchname) AS batchname, cod_operacion, n.num_recibo, num_mvto, fecha_mvto,
         cod_operacion || CASE WHEN length(coalesce(r.num_recibo, n.num_recibo)) >= 6 THEN coalesce(r.num_recibo, n.num_recibo)
                               ELSE lpad(coalesce(r.num_recibo, n.num_recibo), 6, '0') END AS order_id,
         CASE WHEN r.id IS NOT NULL THEN 'C' ELSE e.state END AS state, importe_mvto_riesgo AS value,
         n.tipo_mvto = '13' AND n.situacion_recibo = '12' AS parked,
         substr(cod_operacion, 1, 3) AS modality,
         CASE WHEN regexp_full_match(substr(cod_operacion, 4, 8), '[0-9]+')
              THEN CAST(substr(cod_operacion, 4, 8) AS BIGINT) END AS policy_no
  FROM numbered n LEFT JOIN (SELECT * FROM released WHERE rn = 1) r ON r.id = n.id
  LEFT JOIN events e ON e.tipo_mvto = n.tipo_mvto AND e.situacion_recibo = n.situacion_recibo),
holders AS (
  SELECT s.id, p.broker_code || '-' || p.sub_code AS position_name, max(share_pct) / 100 AS share
  FROM staged s JOIN portfolio p ON p.policy_no = s.policy_no AND p.modality = s.modality AND p.active = 1
       AND s.fecha_mvto BETWEEN p.start_date AND p.end_date
  WHERE s.state IS NOT NULL GROUP BY ALL)
SELECT batchname, cod_operacion, num_recibo, num_mvto, order_id, state, value, position_name,
       CAST(share AS DECIMAL(7,6)) AS share,
       CASE WHEN state IS NULL THEN CASE WHEN parked THEN 'PTE_EMIS' ELSE 'ENV_ORDER' END
            WHEN position_name IS NOT NULL THEN 'ENVIADA'
            WHEN EXISTS (SELECT 1 FROM portfolio p WHERE p.policy_no = s.policy_no AND p.modality = s.modality)
            THEN 'SIN MEDIADOR' ELSE 'NO_CARTERA' END AS status
FROM staged s LEFT JOIN holders USING (id)
"""
