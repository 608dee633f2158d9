"""SQL statements of what the loading jobs return, for DuckDB over tables
registered under their own names.  They state each rule independently of the
DataFrame code and serve as its check."""

from brokerledger.operators.ingest import (RECEIPT_AMOUNTS, RECEIPT_DATES, RECEIPT_NUMERIC,
                                           RECEIPT_REQUIRED, RECEIPT_SIGNED)


def _ymd(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END)")


def _clean(c: str) -> str:
    if c in RECEIPT_AMOUNTS or c == "tipo_cambio":
        return f"replace(ltrim({c}), ',', '.')"
    return c


def _bad_number(c: str) -> str:
    v = _clean(c)
    sign = "-?" if c in RECEIPT_SIGNED else ""
    return f"({v} IS NOT NULL AND NOT regexp_full_match({v}, '{sign}([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"


RECEIPT_REASON = (
    "CASE WHEN " + " OR ".join(f"({c} IS NULL OR trim({c}) = '')" for c in RECEIPT_REQUIRED)
    + " THEN 'null key field' WHEN "
    + " OR ".join(f"({c} IS NOT NULL AND {_ymd(c)} IS NULL)" for c in RECEIPT_DATES)
    + " THEN 'bad date format' WHEN "
    + " OR ".join(_bad_number(c) for c in RECEIPT_NUMERIC)
    + " THEN 'invalid number' END"
)

VALIDATE_RECEIPTS_SQL = f"""
SELECT batchname, line_no, reason FROM (
  SELECT batchname, line_no, {RECEIPT_REASON} AS reason FROM receipt_moves) WHERE reason IS NOT NULL
"""

RECEIPT_FILE_LOAD_SQL = f"""
WITH typed AS (
  SELECT DISTINCT batchname, {_ymd('fecha_datos')} AS fecha_datos, cod_operacion, num_recibo,
         tipo_mvto, num_mvto, {_ymd('fecha_mvto')} AS fecha_mvto, tipo_recibo,
         {_ymd('fecha_efecto_anualidad')} AS fecha_efecto_anualidad,
         {_ymd('fecha_situacion')} AS fecha_situacion, {_ymd('fecha_pago')} AS fecha_pago,
         {_ymd('fecha_cobro')} AS fecha_cobro, {_ymd('fecha_emision')} AS fecha_emision,
         TRY_CAST({_clean('importe_total_recibo')} AS DECIMAL(18,3)) AS importe_total_recibo,
         TRY_CAST({_clean('importe_cobrado')} AS DECIMAL(18,3)) AS importe_cobrado,
         situacion_recibo, iddivisa, idcompania, idpais,
         TRY_CAST({_clean('tipo_cambio')} AS DECIMAL(11,6)) AS tipo_cambio,
         idfiscal_asegurado, nombre_empresa, cod_riesgo, cod_gravamen,
         TRY_CAST({_clean('importe_mvto_riesgo')} AS DECIMAL(18,3)) AS importe_mvto_riesgo,
         cod_aval, cod_garantia, num_recibo_real
  FROM receipt_moves WHERE ({RECEIPT_REASON}) IS NULL),
firsts AS (
  SELECT cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto,
         min(batchname) AS first_batch
  FROM typed
  WHERE cod_operacion IS NOT NULL AND cod_aval IS NOT NULL AND num_recibo IS NOT NULL
    AND num_mvto IS NOT NULL AND cod_gravamen IS NOT NULL AND cod_riesgo IS NOT NULL
    AND tipo_mvto IS NOT NULL
  GROUP BY ALL)
SELECT t.* FROM typed t
LEFT JOIN firsts f USING (cod_operacion, cod_aval, num_recibo, num_mvto, cod_gravamen, cod_riesgo, tipo_mvto)
WHERE f.first_batch IS NULL OR t.batchname = f.first_batch
"""

ROUTE_BATCHES_SQL = """
WITH lines AS (
  SELECT batchname FROM receipt_moves UNION ALL SELECT batchname FROM credit_moves
  UNION ALL SELECT batchname FROM surety_moves UNION ALL SELECT batchname FROM commission_records)
SELECT batchname,
       CASE WHEN batchname LIKE '%MVCAR%' THEN 'credit' WHEN batchname LIKE '%MVFID%' THEN 'surety'
            WHEN batchname LIKE '%COMRM%' THEN 'service' END AS target,
       count(*) AS lines
FROM lines GROUP BY batchname
"""

BATCH_AUDIT_SQL = f"""
WITH r AS (SELECT *, ({RECEIPT_REASON}) IS NOT NULL AS bad,
                  substr(cod_operacion, 1, 3) AS m,
                  TRY_CAST(CASE WHEN regexp_full_match(substr(cod_operacion, 4, 8), '[0-9]+')
                                THEN substr(cod_operacion, 4, 8) END AS BIGINT) AS p
           FROM receipt_moves),
held AS (SELECT DISTINCT modality, policy_no FROM portfolio),
d AS (SELECT batchname, count(*) AS n FROM (
        SELECT DISTINCT * EXCLUDE (line_no) FROM receipt_moves) GROUP BY batchname)
SELECT r.batchname, 1 AS revision, count(*) AS lines, any_value(d.n) AS distinct_lines,
       count(*) FILTER (WHERE bad) AS rejected, count(*) FILTER (WHERE NOT bad) AS accepted,
       count(*) FILTER (WHERE NOT bad AND h.policy_no IS NULL) AS no_portfolio,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error
FROM r LEFT JOIN held h ON h.modality = r.m AND h.policy_no = r.p
JOIN d ON d.batchname = r.batchname
GROUP BY r.batchname
"""

ARCHIVE_WINDOW_SQL = """
SELECT batchname, line_no, createdate, createdate >= TIMESTAMP '2024-12-16 00:00:00' AS archived
FROM receipt_moves
"""


def _amount(start: int) -> str:
    body = f"substr(record, {start}, 17)"
    sign = f"substr(record, {start + 17}, 1)"
    value = f"CAST(CAST({body} AS DECIMAL(17,0)) / 100 AS DECIMAL(17,2))"
    return (f"CASE WHEN NOT regexp_full_match({body}, '[0-9]{{17}}') THEN NULL "
            f"WHEN {sign} = '0' THEN {value} WHEN {sign} = 'p' THEN -{value} END")


def _int(expr: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN {expr} END AS INTEGER)"


SERVICE_COMMISSION_LOAD_SQL = f"""
SELECT batchname, line_no, substr(record, 1, 6) AS mes_cierre, substr(record, 7, 1) AS compania,
       {_int('substr(record, 8, 3)')} AS idpais, substr(record, 11, 11) AS num_poliza,
       {_ymd('substr(record, 22, 8)')} AS fecha_efecto_anualidad,
       substr(record, 30, 2) AS cod_garantia, substr(record, 32, 1) AS cue_riesgo,
       substr(record, 33, 1) AS canal_distrib, substr(record, 34, 4) AS idmediador,
       substr(record, 38, 3) AS tipo_mediador, substr(record, 41, 3) AS tipo_comision,
       substr(record, 44, 3) AS tipo_factura, substr(record, 47, 8) AS num_factura,
       {_int('substr(record, 55, 3)')} AS iddivisa,
       {_ymd('substr(record, 58, 8)')} AS fec_movimiento,
       {_int('substr(record, 66, 4)')} AS num_mvto, {_int('substr(record, 70, 3)')} AS tipo_mvto,
       substr(record, 73, 4) AS idsubclave,
       {_amount(77)} AS importe_emitida, {_amount(95)} AS importe_com_emitida,
       {_amount(113)} AS importe_cobrada, {_amount(131)} AS importe_com_cobrada
FROM commission_records WHERE batchname LIKE '%COMRM%'
"""

ADVANCE_STATUS_SQL = f"""
SELECT batchname, line_no,
       CASE WHEN substr(record, 41, 3) IN ('014', '015')
             AND {_int('substr(record, 70, 3)')} IN (2, 3) THEN 'ENVIADA' ELSE 'NO_APLICA' END AS status
FROM commission_records WHERE batchname LIKE '%COMRM%'
"""


def _run_date(c: str) -> str:
    return (f"(CASE WHEN len(regexp_extract_all({c}, '[0-9]+')) = 1 THEN "
            f"{_ymd(f'regexp_extract({c}, {chr(39)}[0-9]+{chr(39)})')} END)")


def _comma(c: str) -> str:
    return (f"(CASE WHEN len(regexp_extract_all({c}, '[0-9,]+')) = 1 THEN "
            f"TRY_CAST(replace(regexp_extract({c}, '-?[0-9,]+'), ',', '.') AS DECIMAL(18,3)) END)")


CREDIT_COLUMNS = """idmodalidad, num_poliza, idfase, desc_fase, idestado, desc_estado, fecha_sit,
  num_anualidad, fecha_emision, fecha_efecto, fecha_vencimiento, idcliente, nombre_cliente,
  idmediador, nombre_mediador, prima_provisional_int, prima_provisional_ext, porc_tasa_int,
  iddivisa_mercado_int, iddivisa_mercado_ext, prima_min_mercado_int, prima_min_mercado_ext,
  idmodalidad_pol_o, num_pol_o, fecha_traspaso_pol_o, id_sit_pol_o, desc_sit_pol_o, fecha_datos,
  idfiscal_tomador, fecha_ini, fecha_fin, idsubclave, desc_subclave, porc_intermediacion,
  idtipo_mov, idpais, batchname"""

TYPE_CREDIT_MOVEMENTS_SQL = f"""
WITH l AS (SELECT {CREDIT_COLUMNS}, min(line_no) AS line_no FROM credit_moves GROUP BY ALL)
SELECT batchname, line_no, idmodalidad AS modality, num_poliza AS policy_no,
       {_int('num_anualidad')} AS policy_year, {_run_date('fecha_datos')} AS data_date,
       {_run_date('fecha_emision')} AS issue_date,
       coalesce({_run_date('fecha_efecto')}, {_run_date('fecha_emision')}) AS effective_date,
       coalesce({_run_date('fecha_vencimiento')}, DATE '2200-01-01') AS expiry_date,
       {_run_date('fecha_ini')} AS start_raw, {_run_date('fecha_fin')} AS end_raw,
       lpad(idmediador, 4, '0') AS broker_code,
       CASE WHEN idsubclave IS NULL OR trim(idsubclave) = '' THEN '0000' ELSE lpad(idsubclave, 4, '0') END AS sub_code,
       {_comma('porc_intermediacion')} AS share, {_comma('prima_provisional_int')} AS prov_premium_int,
       {_comma('prima_min_mercado_int')} AS min_premium_int, {_comma('porc_tasa_int')} AS rate_int,
       idfiscal_tomador AS holder_tax_id, nombre_cliente AS holder_name,
       {_int('idtipo_mov')} AS movement_type, {_int('idpais')} AS country_id
FROM l
"""

DERIVE_VALIDITY_SQL = f"""
WITH t AS ({TYPE_CREDIT_MOVEMENTS_SQL})
SELECT batchname, line_no,
       CASE WHEN start_raw IS NULL THEN end_raw
            WHEN end_raw IS NULL AND start_raw > expiry_date THEN expiry_date
            ELSE coalesce(start_raw, effective_date, issue_date) END AS start_date,
       coalesce(end_raw, expiry_date) AS end_date
FROM t
"""


def _position(c: str) -> str:
    head = f"regexp_extract({c}, '^([^_-]*)[_-](.*)$', 1)"
    tail = f"regexp_extract({c}, '^([^_-]*)[_-](.*)$', 2)"
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN regexp_matches({c}, '[_-]') THEN lpad({head}, 4, '0') || '-' || lpad({tail}, 4, '0') "
            f"WHEN length({c}) > 4 THEN '0000-0000' ELSE lpad({c}, 4, '0') || '-0000' END")


NORMALIZE_BROKER_CODES_SQL = f"""
SELECT batchname, line_no, idmediador AS raw_code, {_position('idmediador')} AS position_name
FROM surety_moves
"""

SURETY_COLUMNS = """fecha_datos, fecha_ejecucion, idpais, idmodalidad, num_poliza, idcliente,
  idcomercial, idcnae, num_aval_host, num_expediente, num_aval_fianza, idsubmodalidad,
  desc_submodalidad, fecha_efecto, fecha_vencimiento, importe_aseg_aval, idcobertura,
  desc_cobertura, fecha_ini_cobertura, fecha_fin_cobertura, importe_aseg_cobertura,
  iddivisa_cobertura, idmediador, idfiscal_asegurado, nombre_asegurado, idfiscal_tomador,
  nombre_tomador, idcondicionado, tipo_coaseguro, idmodalidad_host, num_poliza_host, id_sit,
  polisitu, causapol, numsitua, nombre_mediador, idfiscal_mediador, tipo_mediador, idoficina,
  idfase, importe_prima_emitida, idtipo_mov, batchname"""

TYPE_SURETY_MOVEMENTS_SQL = f"""
WITH l AS (SELECT {SURETY_COLUMNS}, min(line_no) AS line_no FROM surety_moves GROUP BY ALL)
SELECT batchname, line_no, idmodalidad AS modality, num_poliza AS policy_no,
       idsubmodalidad AS sub_modality,
       TRY_CAST(CASE WHEN regexp_full_match(num_aval_fianza, '[0-9]+') THEN num_aval_fianza END AS DECIMAL(30,0)) AS bond_no,
       TRY_CAST(CASE WHEN regexp_full_match(num_aval_host, '[0-9]+') THEN num_aval_host END AS BIGINT) AS host_bond_no,
       TRY_CAST(CASE WHEN regexp_full_match(num_expediente, '[0-9]+') THEN num_expediente END AS BIGINT) AS case_no,
       {_run_date('fecha_datos')} AS data_date, {_run_date('fecha_efecto')} AS effective_date,
       {_run_date('fecha_vencimiento')} AS expiry_date,
       {_comma('importe_aseg_aval')} AS insured_amount, {_comma('importe_prima_emitida')} AS issued_premium,
       {_position('idmediador')} AS position_name, idfiscal_tomador AS holder_tax_id,
       rtrim(replace(replace(nombre_tomador, chr(9), ' '), '"', ''), ' ') AS holder_name,
       {_int('idtipo_mov')} AS movement_type, {_int('idpais')} AS country_id
FROM l
"""

FLAG_UNKNOWN_COUNTRY_SQL = f"""
WITH lines AS (
  SELECT 'credit' AS source, batchname, line_no, idpais FROM credit_moves
  UNION ALL SELECT 'surety', batchname, line_no, idpais FROM surety_moves),
known AS (SELECT DISTINCT TRY_CAST(item_id AS INTEGER) AS id FROM classifiers
          WHERE remove_date = DATE '2200-01-01' AND is_last AND category = 'COUNTRY')
SELECT source, batchname, line_no, {_int('idpais')} AS country_id,
       CASE WHEN {_int('idpais')} BETWEEN 1 AND 52
              OR {_int('idpais')} IN (SELECT id FROM known WHERE id IS NOT NULL)
            THEN 'PENDIENTE' ELSE 'ERROR_PAIS' END AS status
FROM lines
"""

MOVEMENT_HISTORY_SQL = f"""
WITH lines AS (
  SELECT 'credit' AS source, batchname, line_no, modality, policy_no, movement_type, country_id
  FROM ({TYPE_CREDIT_MOVEMENTS_SQL})
  UNION ALL
  SELECT 'surety', batchname, line_no, modality, policy_no, movement_type, country_id
  FROM ({TYPE_SURETY_MOVEMENTS_SQL}))
SELECT source, batchname, line_no, modality, policy_no, movement_type,
       CASE WHEN country_id BETWEEN 1 AND 52
              OR country_id IN (SELECT TRY_CAST(item_id AS INTEGER) FROM classifiers
                                WHERE remove_date = DATE '2200-01-01' AND is_last AND category = 'COUNTRY'
                                  AND TRY_CAST(item_id AS INTEGER) IS NOT NULL)
            THEN 'ENVIADO' ELSE 'ERROR_PAIS' END AS status
FROM lines
"""
