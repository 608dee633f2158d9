"""SQL statements of what the booking checks return (DuckDB)."""

_BOOKED = """
    SELECT txn_seq, a.position_name, max(CASE WHEN coalesce(a.share, 0) = 0 THEN 1 ELSE a.share END) AS share
    FROM (SELECT txn_seq, unnest(assignments) AS a FROM txns) WHERE a.position_name IS NOT NULL GROUP BY ALL"""

ASSIGNMENT_AUDIT_SQL = f"""
WITH booked AS ({_BOOKED}),
held AS (
    SELECT t.txn_seq, p.broker_code || '-' || p.sub_code AS position_name,
           max(CASE WHEN coalesce(p.share_pct, 0) = 0 THEN 1 ELSE CAST(p.share_pct AS DECIMAL(12,6)) * 0.01 END) AS share
    FROM txns t JOIN portfolio p ON p.active = 1 AND p.modality = substr(t.order_id, 1, 3)
         AND p.policy_no = try_cast(t.policy_no AS BIGINT) AND t.movement_date BETWEEN p.start_date AND p.end_date
    GROUP BY ALL),
differing AS (
    SELECT txn_seq, position_name, b.share AS booked_share, h.share AS held_share,
           CASE WHEN h.share IS NULL THEN 'WRONG_BROKER' WHEN b.share IS NULL THEN 'MISSING_BROKER'
                ELSE 'WRONG_SHARE' END AS issue
    FROM booked b FULL JOIN held h USING (txn_seq, position_name)
    WHERE b.share IS DISTINCT FROM h.share AND txn_seq IN (SELECT txn_seq FROM held)
    UNION ALL
    SELECT txn_seq, NULL, NULL, NULL, 'NO_HOLDER' FROM txns WHERE txn_seq NOT IN (SELECT txn_seq FROM held))
SELECT txn_seq, position_name, issue,
       CASE WHEN issue = 'NO_HOLDER' THEN '-NOCAR' WHEN txn_seq NOT IN (SELECT txn_seq FROM booked) THEN '-SINMED'
            WHEN txn_seq IN (SELECT txn_seq FROM credits WHERE txn_seq IS NOT NULL) THEN '-CRED' ELSE '-TXN' END AS kind,
       CAST(booked_share AS DECIMAL(7,6)) AS booked_share, CAST(held_share AS DECIMAL(7,6)) AS held_share
FROM differing
"""

UNCOMMISSIONED_PREMIUM_SQL = f"""
WITH booked AS ({_BOOKED}),
repeats AS (
    SELECT *, max(txn_seq) OVER (PARTITION BY batch_name, order_id, line_number, sub_line_number, event_type) AS kept
    FROM txns),
paid AS (
    SELECT DISTINCT r.kept AS txn_seq, c.position_name
    FROM credits c JOIN repeats r USING (txn_seq) WHERE contains(c.name, 'Comision_'))
SELECT b.position_name, strftime(r.compensation_date, '%Y%m') AS month, r.unit, r.state, count(*) AS transactions,
       CAST(sum(round(CAST(r.value * b.share AS DECIMAL(38,9)), 2)) AS DECIMAL(28,2)) AS premium
FROM repeats r JOIN booked b USING (txn_seq)
WHERE r.kept = r.txn_seq AND (r.txn_seq, b.position_name) NOT IN (SELECT (txn_seq, position_name) FROM paid WHERE position_name IS NOT NULL)
GROUP BY ALL
"""

BROKER_BOOK_CHANGES_SQL = """
WITH ends AS (SELECT last_day(CAST(d AS DATE)) AS day, last_day(CAST(d - INTERVAL 1 MONTH AS DATE)) AS before
              FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d)),
days AS (SELECT day FROM ends UNION SELECT before FROM ends),
held AS (SELECT DISTINCT d.day, p.modality, p.policy_no, p.broker_code || '-' || p.sub_code AS position_name
         FROM portfolio p JOIN days d ON p.active = 1 AND d.day BETWEEN p.start_date AND p.end_date),
anyone AS (SELECT DISTINCT day, modality, policy_no FROM held),
moves AS (
    SELECT e.day, e.before, h.position_name, h.modality, h.policy_no, bool_or(h.day = e.before) AS opening, bool_or(h.day = e.day) AS closing
    FROM ends e JOIN held h ON h.day IN (e.day, e.before) GROUP BY ALL),
known AS (
    SELECT m.*, o.day IS NOT NULL AS any_before, c.day IS NOT NULL AS any_now
    FROM moves m LEFT JOIN anyone o ON o.day = m.before AND o.modality = m.modality AND o.policy_no = m.policy_no
    LEFT JOIN anyone c ON c.day = m.day AND c.modality = m.modality AND c.policy_no = m.policy_no)
SELECT position_name, strftime(day, '%Y%m') AS month, count(*) FILTER (opening) AS opening,
       count(*) FILTER (closing AND NOT opening AND NOT any_before) AS won,
       count(*) FILTER (closing AND NOT opening AND any_before) AS taken_over,
       count(*) FILTER (opening AND NOT closing AND NOT any_now) AS lost,
       count(*) FILTER (opening AND NOT closing AND any_now) AS passed_on, count(*) FILTER (closing) AS closing
FROM known GROUP BY position_name, day
"""
