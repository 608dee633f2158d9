"""SQL statements of what the portfolio, search and vendor jobs return (DuckDB)."""

from brokerledger.operators.ingest_sql import DERIVE_VALIDITY_SQL, TYPE_CREDIT_MOVEMENTS_SQL, TYPE_SURETY_MOVEMENTS_SQL

LIVE = "remove_date = DATE '2200-01-01' AND is_last"


def _product_match(rows: str, modality: str, policy: str, sub: str, unit: str) -> str:
    """Rows of ``rows`` (with a ``rid``) joined to their single matching product."""
    return f"""
SELECT r.rid, p.item_id, p.name, p.attr1, p.num1, p.num2, p.flag1, p.flag2
FROM {rows} r JOIN classifiers p
  ON p.{LIVE.replace(' AND is_last', ' AND p.is_last')} AND p.category = 'PRODUCT' AND p.attr2 = r.{modality}
 AND p.attr5 = CAST({unit} AS VARCHAR)
 AND coalesce(nullif(nullif(p.attr3, ''), '0'), 'none') = coalesce(nullif(nullif({sub}, ''), '0'), 'none')
 AND (p.attr4 IS NULL OR regexp_matches(coalesce(lpad(CAST(r.{policy} AS VARCHAR), 8, '0'), ''), p.attr4))"""


WITH_PRODUCT_SQL = f"""
WITH rows AS (SELECT *, row_number() OVER () AS rid FROM portfolio),
m AS ({_product_match('rows', 'modality', 'policy_no', 'r.sub_modality', "CASE WHEN r.country_id = 151 THEN 2 ELSE 1 END")})
SELECT r.policy_no, r.policy_year, r.broker_code, r.sub_code, r.start_date, r.modality,
       CASE WHEN trim(coalesce(r.modality, '')) = '' THEN NULL WHEN m.rid IS NOT NULL THEN m.item_id ELSE r.modality END AS product_id,
       CASE WHEN trim(coalesce(r.modality, '')) = '' THEN NULL WHEN m.rid IS NOT NULL THEN m.name ELSE r.modality END AS product_name,
       CASE WHEN trim(coalesce(r.modality, '')) = '' THEN NULL WHEN m.rid IS NOT NULL THEN m.attr1 ELSE 'CREDITO' END AS line,
       CASE WHEN m.flag2 = false THEN m.num1 END AS issue_rate,
       CASE WHEN m.flag2 = false THEN m.num2 END AS renewal_rate,
       m.flag1, m.flag2
FROM rows r LEFT JOIN m ON m.rid = r.rid
"""

BROKERS_ON_DATE_SQL = """
SELECT modality, policy_no, count(DISTINCT (broker_code, sub_code)) AS brokers,
       CAST(sum(share_pct) AS DECIMAL(15,2)) AS total_share,
       min(CASE WHEN principal_broker = 1 THEN broker_code || '-' || sub_code END) AS principal
FROM portfolio
WHERE active = 1 AND start_date <= DATE '2024-06-30' AND DATE '2024-06-30' <= end_date
GROUP BY modality, policy_no
"""

POLICYHOLDER_MERGE_SQL = """
WITH e AS (SELECT modality, policy_no, holder_name AS old FROM (
             SELECT *, row_number() OVER (PARTITION BY modality, policy_no
                                          ORDER BY modified_at DESC NULLS LAST, holder_name DESC NULLS LAST) AS rn
             FROM portfolio) WHERE rn = 1),
l AS (SELECT idmodalidad AS modality,
             TRY_CAST(CASE WHEN regexp_full_match(num_poliza, '[0-9]+') THEN num_poliza END AS BIGINT) AS policy_no,
             max_by(nombre_cliente, (batchname, line_no, nombre_cliente)) AS new
      FROM credit_moves GROUP BY ALL),
b AS (SELECT coalesce(e.modality, l.modality) AS modality, coalesce(e.policy_no, l.policy_no) AS policy_no,
             e.old, l.new, e.modality IS NOT NULL OR e.policy_no IS NOT NULL AS in_book,
             l.modality IS NOT NULL OR l.policy_no IS NOT NULL AS in_load
      FROM e FULL OUTER JOIN l ON e.modality = l.modality AND e.policy_no = l.policy_no),
a AS (SELECT *, CASE WHEN in_load AND NOT in_book THEN 'insert'
                     WHEN in_book AND in_load AND old IS NOT NULL AND new IS NOT NULL AND old <> new THEN 'update'
                     ELSE 'none' END AS action FROM b)
SELECT modality, policy_no, CASE WHEN action IN ('insert', 'update') THEN new ELSE old END AS holder_name, action
FROM a
"""

TRANSFERRED_POLICY_STAGE_SQL = """
WITH q AS (
  SELECT lpad(idmodalidad, 3, '0') AS modality, lpad(num_poliza, 8, '0') AS policy,
         lpad(idmodalidad_pol_o, 3, '0') AS origin_modality, lpad(num_pol_o, 8, '0') AS origin_policy,
         CAST(try_strptime(fecha_traspaso_pol_o, '%Y%m%d') AS DATE) AS transfer_date,
         lpad(idmediador, 4, '0') AS broker_code, batchname, line_no
  FROM credit_moves
  WHERE regexp_full_match(fecha_traspaso_pol_o, '[0-9]{8}')
    AND try_strptime(fecha_traspaso_pol_o, '%Y%m%d') IS NOT NULL
    AND trim(desc_sit_pol_o) IN ('FINALIZADO', 'CONFIRMADO')),
f AS (SELECT q.* FROM q WHERE NOT EXISTS (
        SELECT 1 FROM portfolio p WHERE p.modality = q.modality AND p.policy_no = TRY_CAST(q.policy AS BIGINT)))
SELECT modality, policy, origin_modality, origin_policy, transfer_date, broker_code,
       DATE '2022-01-01' AS valid_from, DATE '2200-01-01' AS valid_to
FROM (SELECT *, row_number() OVER (PARTITION BY modality, policy
                                   ORDER BY transfer_date DESC, batchname DESC, line_no DESC,
                                            origin_modality DESC, origin_policy DESC, broker_code DESC) AS rn FROM f)
WHERE rn = 1
"""

PORTFOLIO_SNAPSHOT_SQL = "SELECT DATE '2025-01-15' AS snapshot_date, * FROM portfolio"

CREDIT_MOVES_CTE = f"""
tm AS ({TYPE_CREDIT_MOVEMENTS_SQL}),
dv AS ({DERIVE_VALIDITY_SQL}),
mv0 AS (SELECT tm.* EXCLUDE (policy_no),
               TRY_CAST(CASE WHEN regexp_full_match(tm.policy_no, '[0-9]+') THEN tm.policy_no END AS BIGINT) AS policy_no,
               dv.start_date, dv.end_date, row_number() OVER () AS rid
        FROM tm JOIN dv USING (batchname, line_no)),
pm AS ({_product_match('mv0', 'modality', 'policy_no', 'NULL', '1')}),
mv AS (SELECT mv0.*, CASE WHEN trim(coalesce(mv0.modality, '')) = '' THEN NULL
                          ELSE coalesce(pm.item_id, mv0.modality) END AS product_id
       FROM mv0 LEFT JOIN pm ON pm.rid = mv0.rid)
"""


def _latest(where: str) -> str:
    return f"""(SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY modality, policy_no
                                 ORDER BY batchname DESC, line_no DESC) AS rn
    FROM mv WHERE {where}) WHERE rn = 1)"""


UPSERT_CREDIT_POLICIES_SQL = f"""
WITH {CREDIT_MOVES_CTE},
m AS {_latest("movement_type IN (1, 4) AND policy_no IS NOT NULL AND modality IS NOT NULL")},
hits AS (SELECT m.modality, m.policy_no, bool_or(b.policy_year = m.policy_year) AS year_hit, count(b.policy_no) AS n
         FROM m LEFT JOIN portfolio b
           ON b.policy_no = m.policy_no AND b.product_id = m.product_id AND b.broker_code = m.broker_code
          AND b.sub_code = m.sub_code AND b.effective_date = m.effective_date AND b.start_date = m.start_date
         GROUP BY ALL)
SELECT m.modality, m.policy_no, m.policy_year, m.product_id, m.broker_code, m.sub_code, m.effective_date,
       m.start_date, m.end_date, m.expiry_date, CAST(m.share * 100 AS DECIMAL(5,2)) AS share_pct,
       CASE WHEN m.start_date = m.end_date THEN 0 ELSE 1 END AS active,
       CAST(CASE WHEN m.country_id BETWEEN 1 AND 52 THEN 116 ELSE m.country_id END AS INTEGER) AS country_id,
       CASE WHEN coalesce(h.year_hit, false) THEN 'update' WHEN h.n > 0 THEN 'no_effect' ELSE 'insert' END AS action
FROM m JOIN hits h ON h.modality = m.modality AND h.policy_no = m.policy_no
"""

INHERIT_SPECIAL_RATES_SQL = f"""
WITH u AS ({UPSERT_CREDIT_POLICIES_SQL}),
r AS (SELECT policy_no, product_id, broker_code, sub_code, special_issue_rate AS sir, special_renewal_rate AS srr
      FROM (SELECT *, row_number() OVER (PARTITION BY policy_no, product_id, broker_code, sub_code
                                         ORDER BY expiry_date DESC, start_date DESC, policy_year DESC,
                                                  coalesce(special_issue_rate, -1) DESC,
                                                  coalesce(special_renewal_rate, -1) DESC) AS rn
            FROM portfolio) WHERE rn = 1)
SELECT u.modality, u.policy_no, u.product_id, u.broker_code, u.sub_code,
       CAST(nullif(r.sir, 0) AS DECIMAL(4,3)) AS special_issue_rate,
       CAST(nullif(r.srr, 0) AS DECIMAL(4,3)) AS special_renewal_rate
FROM u LEFT JOIN r ON r.policy_no = u.policy_no AND r.product_id = u.product_id
                  AND r.broker_code = u.broker_code AND r.sub_code = u.sub_code
WHERE u.action = 'insert'
"""

SHORTEN_POLICIES_SQL = f"""
WITH {CREDIT_MOVES_CTE},
m AS {_latest("movement_type = 3")}
SELECT b.modality, b.policy_no, b.policy_year, b.broker_code, b.sub_code, b.start_date AS old_start_date,
       CAST(m.expiry_date + INTERVAL 1 DAY AS DATE) AS start_date,
       CAST(m.expiry_date + INTERVAL 1 DAY AS DATE) AS transfer_effective_date
FROM portfolio b JOIN m ON b.modality = m.modality AND b.policy_no = m.policy_no
WHERE b.active = 2 AND b.expiry_date > m.expiry_date
"""

UPSERT_SURETY_BONDS_SQL = f"""
WITH ts AS ({TYPE_SURETY_MOVEMENTS_SQL}),
s0 AS (SELECT ts.* EXCLUDE (policy_no),
              TRY_CAST(CASE WHEN regexp_full_match(ts.policy_no, '[0-9]+') THEN ts.policy_no END AS BIGINT) AS policy_no,
              row_number() OVER () AS rid FROM ts),
pm AS ({_product_match('s0', 'modality', 'policy_no', 'r.sub_modality', '1')}),
s AS (SELECT s0.*, CASE WHEN trim(coalesce(s0.modality, '')) = '' THEN NULL
                        ELSE coalesce(pm.item_id, s0.modality) END AS product_id
      FROM s0 LEFT JOIN pm ON pm.rid = s0.rid WHERE s0.movement_type IN (1, 4)),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY modality, policy_no, bond_no
                                                  ORDER BY batchname DESC, line_no DESC) AS rn FROM s) WHERE rn = 1),
hits AS (SELECT m.rid, count(b.policy_no) AS n FROM m LEFT JOIN portfolio b
           ON b.policy_no = m.policy_no AND b.product_id = m.product_id AND b.bond_no = m.bond_no
          AND b.host_bond_no = m.host_bond_no AND b.broker_code || '-' || b.sub_code = m.position_name
          AND b.effective_date = m.effective_date AND b.start_date = m.effective_date
         GROUP BY m.rid)
SELECT m.modality, m.policy_no, m.bond_no, m.host_bond_no, m.product_id, m.position_name,
       m.effective_date AS issue_date, m.effective_date,
       CASE WHEN m.expiry_date IS NULL OR m.expiry_date = DATE '2099-12-31' THEN DATE '2200-01-01'
            ELSE m.expiry_date END AS end_date,
       CAST(100 AS DECIMAL(5,2)) AS share_pct, m.country_id,
       CASE WHEN h.n > 0 THEN 'update' ELSE 'insert' END AS action
FROM m JOIN hits h ON h.rid = m.rid
"""

SCOPE_TO_USERS_SQL = """
SELECT 'T:' || territory AS user_id, position_seq, position_name FROM brokers WHERE territory IS NOT NULL
UNION ALL
SELECT 'M:' || channel_manager || '@' || territory, position_seq, position_name FROM brokers
WHERE territory IS NOT NULL AND channel_manager IS NOT NULL
UNION ALL
SELECT 'CENTRAL_ES', position_seq, position_name FROM brokers
WHERE territory IN ('DT CENTRO', 'DT NORTE', 'DT SUR', 'DT CATALUÑA-BALEARES', 'DT LEVANTE', 'DT NOROESTE')
UNION ALL
SELECT 'CENTRAL', position_seq, position_name FROM brokers
"""

SEARCH_BROKERS_SQL = """
SELECT position_seq, position_name, host_id, first_name, last_name, territory, channel_manager
FROM brokers
WHERE contains(lower(coalesce(broker_code, '') || '-' || coalesce(sub_code, '') || ' ' || coalesce(host_id, '')
                     || ' ' || coalesce(first_name, '') || ' ' || coalesce(last_name, '')), lower('ré'))
  AND territory IN ('DT CENTRO', 'DT NORTE', 'DT SUR', 'DT CATALUÑA-BALEARES', 'DT LEVANTE', 'DT NOROESTE')
"""

SEARCH_PORTFOLIO_SQL = """
WITH pos AS (SELECT broker_code, sub_code, position_name FROM (
               SELECT *, row_number() OVER (PARTITION BY broker_code, sub_code ORDER BY position_seq) AS rn
               FROM brokers) WHERE rn = 1)
SELECT p.policy_no, p.modality, p.policy_year, p.broker_code, p.sub_code,
       coalesce(b.position_name, p.broker_code || '-' || p.sub_code) AS position_name,
       p.start_date, p.end_date, p.active, p.holder_name
FROM portfolio p LEFT JOIN pos b ON b.broker_code = p.broker_code AND b.sub_code = p.sub_code
WHERE p.line = 'CREDITO' AND p.start_date < DATE '2024-06-30' AND DATE '2024-06-30' < p.end_date
"""

VENDOR_PAYMENT_TERMS_SQL = f"""
WITH c AS (SELECT * FROM classifiers WHERE {LIVE} AND category = 'COUNTRY'),
e AS (SELECT DISTINCT item_id AS entity FROM classifiers WHERE {LIVE} AND category = 'ENTITY'),
j AS (SELECT b.*, e.entity, c.name AS cname, coalesce(c.flag1, false) AS eu
      FROM brokers b CROSS JOIN e LEFT JOIN c ON c.item_id = CAST(b.country_id AS VARCHAR)),
r AS (SELECT *,
        CASE WHEN entity IN ('CE01', 'CE14') AND coalesce(cname = 'España', false) THEN
               coalesce(CASE WHEN payment_method = 1 THEN 'E' WHEN payment_method = 2 AND NOT eu THEN 'O'
                             WHEN payment_method = 2 AND coalesce(own_invoicing, false) THEN 'X'
                             WHEN payment_method = 2 THEN 'W' END, '')
             WHEN entity = 'CE03' AND coalesce(cname = 'Portugal', false) THEN 'V'
             WHEN entity NOT IN ('CE01', 'CE14', 'CE03') THEN
               coalesce(CASE payment_method WHEN 1 THEN 'C' WHEN 2 THEN 'T' WHEN 3 THEN 'P' END, '')
             ELSE '' END AS route
      FROM j)
SELECT position_seq, entity,
       CASE WHEN entity IN ('CE01', 'CE14') THEN
              CASE WHEN cname = 'España' THEN 'PNAC' WHEN eu THEN 'PRUE' ELSE 'PEXT' END
            WHEN entity = 'CE03' THEN
              CASE WHEN cname = 'Portugal' THEN 'PNAC' WHEN eu THEN 'PRUE' ELSE 'PEXT' END
            ELSE 'PLAT' END AS account_group,
       route, CASE WHEN route = '' THEN '' ELSE '000' || route END AS terms
FROM r
"""

VENDOR_BANK_DETAILS_SQL = f"""
SELECT b.position_seq, b.iban,
       CASE WHEN substr(b.iban, 1, 2) IN ('ES', 'PT') THEN substr(b.iban, 5, 8) END AS bank_key,
       CASE WHEN substr(b.iban, 1, 2) IN ('ES', 'PT') THEN coalesce(k.name, 'NO_ENCONTRADO') END AS bank_name,
       CASE WHEN substr(b.iban, 1, 2) = 'PT' THEN substr(b.iban, 13, 11) ELSE substr(b.iban, 15) END AS account,
       b.position_seq IN (SELECT position_seq FROM payments) AS has_payments
FROM brokers b
LEFT JOIN (SELECT * FROM classifiers WHERE {LIVE} AND category = 'BANK') k
       ON substr(b.iban, 1, 2) IN ('ES', 'PT') AND k.item_id = substr(b.iban, 5, 8)
"""
