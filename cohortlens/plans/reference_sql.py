"""Reference SQL (DuckDB dialect) stating what the reports return, used to test them.

Each constant is a query over the seven tables registered as views under their own names. A
shared prelude of CTEs (current tickets, classified subjects, cohorts, pairs, rollups) is
prepended by :func:`render`, which also fills in the reporting date and window. The statements
are written straight from the report definitions, independently of the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from cohortlens.functions.text import ACCENTED, UNACCENTED
from cohortlens.model import (
    as_date,
    churn_period,
    current_period,
    matured_history,
    normalize_window,
    previous_period,
    trend_period,
)


def _fold(x: str) -> str:
    return f"translate(upper(rtrim({x}, ' ')), '{ACCENTED}', '{UNACCENTED}')"


def _r1(x: str) -> str:
    return f"(CAST(printf('%.1f', CAST({x} AS DOUBLE)) AS DOUBLE) + 0.0)"


def _rate(n: str, d: str) -> str:
    return f"coalesce({_r1(f'CAST({n} AS DOUBLE) / nullif({d}, 0) * 100')}, 0.0)"


PRELUDE = f"""
WITH cur_tickets AS (
  SELECT ticket_id, customer_id, subject_id, channel_id, created_at, updated_at, status, protocol
  FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id
                                     ORDER BY updated_at DESC NULLS LAST) AS rn
        FROM tickets) WHERE rn = 1),
subj AS (
  SELECT subject_id, subject, {_fold('subject')} AS fsubject,
    coalesce(subject IS NOT NULL AND NOT ({_fold('subject')} LIKE '%AGENDAMENTO%SERVI%'
      OR {_fold('subject')} LIKE '%REAGENDAMENTO%SERVI%'
      OR {_fold('subject')} LIKE '%FALTA DE INTERA%'
      OR {_fold('subject')} LIKE '%ATRASO%AGENDA%'
      OR {_fold('subject')} LIKE '%ATRASO%ROTA%'), false) AS eligible,
    coalesce({_fold('subject')} LIKE '%INSTALA%INTERNET%', false) AS installation
  FROM subjects),
elig AS (
  SELECT t.*, s.subject, s.fsubject FROM cur_tickets t JOIN subj s ON s.subject_id = t.subject_id
  WHERE s.eligible),
real_cust AS (
  SELECT * FROM customers WHERE name IS NOT NULL AND NOT contains({_fold('name')}, 'TESTE')),
base_contracts AS (
  SELECT k.contract_id, k.customer_id, c.name, c.mobile_phone, c.phone, k.activation_date,
         k.kind, k.status, k.cancel_date, k.neighborhood
  FROM contracts k JOIN real_cust c ON c.customer_id = k.customer_id
  WHERE k.kind IN ('I', 'M') AND k.activation_date IS NOT NULL),
all_pairs AS (
  SELECT k.contract_id, k.customer_id, k.name, k.activation_date, k.kind, k.neighborhood,
         k.status AS contract_status, e.ticket_id, e.subject_id, e.subject, e.fsubject,
         e.channel_id, e.created_at, e.updated_at, e.status, e.protocol,
         CAST(date_diff('day', k.activation_date, CAST(e.created_at AS DATE)) AS BIGINT)
           AS days_after
  FROM base_contracts k JOIN elig e ON e.customer_id = k.customer_id
   AND e.created_at >= CAST(k.activation_date AS TIMESTAMP)
   AND e.created_at < CAST(k.activation_date AS TIMESTAMP) + INTERVAL 30 DAY),
per_contract AS (
  SELECT contract_id, count(*) AS n, min(created_at) AS first_at FROM all_pairs
  GROUP BY contract_id),
rolled AS (
  SELECT b.*, CAST(coalesce(a.n, 0) AS BIGINT) AS ticket_count, a.first_at AS first_contact_at,
         CAST(date_diff('day', b.activation_date, CAST(a.first_at AS DATE)) AS BIGINT)
           AS days_to_first,
         coalesce(a.n, 0) > 0 AS contacted
  FROM base_contracts b LEFT JOIN per_contract a ON a.contract_id = b.contract_id),
cohort AS (
  SELECT * FROM base_contracts WHERE status IS NOT NULL AND status <> 'P'
   AND activation_date BETWEEN DATE '{{cur_lo}}' AND DATE '{{as_of}}'),
pairs AS (
  SELECT * FROM all_pairs WHERE contract_status IS NOT NULL AND contract_status <> 'P'
   AND activation_date BETWEEN DATE '{{cur_lo}}' AND DATE '{{as_of}}'),
rollup AS (
  SELECT * FROM rolled WHERE status IS NOT NULL AND status <> 'P'
   AND activation_date BETWEEN DATE '{{cur_lo}}' AND DATE '{{as_of}}'),
installer AS (
  SELECT w.customer_id, max(w.work_order_id) AS work_order_id,
         arg_max(w.technician_id, w.work_order_id) AS technician_id,
         arg_max(w.opened_at, w.work_order_id) AS opened_at
  FROM work_orders w JOIN subj s ON s.subject_id = w.subject_id
  WHERE w.technician_id > 0 AND s.installation GROUP BY w.customer_id),
known_installer AS (
  SELECT i.customer_id, e.name AS technician
  FROM installer i JOIN employees e ON e.employee_id = i.technician_id),
churn_cohort AS (
  SELECT r.*, coalesce(r.cancel_date <> DATE '0001-01-01' AND r.cancel_date > r.activation_date,
                       false) AS churned
  FROM rolled r
  WHERE r.activation_date BETWEEN DATE '{{churn_lo}}' AND DATE '{{churn_hi}}'
    AND NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.customer_id = r.customer_id
                    AND w.subject_id = 313 AND CAST(w.opened_at AS DATE) = r.activation_date)),
hist_churn AS (
  SELECT r.*, coalesce(r.cancel_date <> DATE '0001-01-01' AND r.cancel_date > r.activation_date,
                       false) AS churned
  FROM rolled r
  WHERE r.activation_date <= DATE '{{hist_hi}}'
    AND NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.customer_id = r.customer_id
                    AND w.subject_id = 313 AND CAST(w.opened_at AS DATE) = r.activation_date)),
hist_rollup AS (SELECT * FROM rolled WHERE status IS NOT NULL AND status <> 'P'),
hist_pairs AS (
  SELECT * FROM all_pairs WHERE contract_status IS NOT NULL AND contract_status <> 'P'),
chan AS (SELECT channel_id, channel FROM channels)
"""

_STATUS_LABEL = """CASE status WHEN 'T' THEN 'Triagem' WHEN 'C' THEN 'Cancelado'
  WHEN 'F' THEN 'Finalizado' WHEN 'EX' THEN 'Em Execução' WHEN 'OSAB' THEN 'OS Aberta'
  WHEN 'OSAG' THEN 'OS Agendada' WHEN 'OSEX' THEN 'OS Execução' ELSE status END"""

_NEIGHBORHOOD_LABEL = "nullif(upper(trim(neighborhood)), '')"
_CHANNEL_TEXT = "coalesce(c.channel, 'Não informado')"

_PERIODS = """, instants AS (
  SELECT ticket_id, changed_at, arg_max(status, change_id) AS status
  FROM ticket_status_log GROUP BY ticket_id, changed_at),
changes AS (
  SELECT *, lag(status) OVER w AS earlier, row_number() OVER w AS n FROM instants
  WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at)),
periods AS (
  SELECT ticket_id, CAST(row_number() OVER w AS BIGINT) AS step, status, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to, lead(status) OVER w AS later_status
  FROM changes WHERE n = 1 OR status IS DISTINCT FROM earlier
  WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at))"""

TICKET_STATUS_HISTORY_SQL = _PERIODS + """
SELECT ticket_id, step, status, valid_from, valid_to FROM periods"""

REOPENED_TICKETS_SQL = _PERIODS + f""", p AS (
  SELECT ticket_id, count(*) FILTER (WHERE status = 'F') AS f,
    count(*) FILTER (WHERE status = 'F' AND later_status <> 'C') AS r
  FROM periods GROUP BY ticket_id)
SELECT min(subject) AS subject, count(*) AS tickets, count(*) FILTER (WHERE f > 0) AS finished,
  count(*) FILTER (WHERE r > 0) AS reopened, CAST(coalesce(sum(r), 0) AS BIGINT) AS reopenings,
  {_rate('count(*) FILTER (WHERE r > 0)', 'count(*) FILTER (WHERE f > 0)')} AS reopened_pct
FROM (SELECT DISTINCT ticket_id, subject, fsubject FROM hist_pairs) h LEFT JOIN p USING (ticket_id)
GROUP BY fsubject"""

STATUS_FLOW_SQL = _PERIODS + """, p AS (
  SELECT *, lead(status) OVER (PARTITION BY ticket_id ORDER BY step) AS next_status FROM periods),
h AS (SELECT *, CASE WHEN next_status IS NOT NULL
                     THEN CAST(floor(epoch(valid_to - valid_from) / 3600) AS BIGINT) END AS h FROM p)
SELECT status, next_status,
  CASE status WHEN 'T' THEN 'Triagem' WHEN 'C' THEN 'Cancelado' WHEN 'F' THEN 'Finalizado'
    WHEN 'EX' THEN 'Em Execução' WHEN 'OSAB' THEN 'OS Aberta' WHEN 'OSAG' THEN 'OS Agendada'
    WHEN 'OSEX' THEN 'OS Execução' ELSE status END AS status_label,
  count(*) AS periods, count(DISTINCT ticket_id) AS tickets, avg(h) AS mean_hours,
  quantile_disc(h, 0.5) AS median_hours FROM h GROUP BY status, next_status"""

TICKET_FIRST_RESPONSE_SQL = _PERIODS + f""", a AS (
  SELECT e.ticket_id, e.created_at, e.subject, e.fsubject, coalesce(c.channel, 'Não informado') AS channel,
    (SELECT min(valid_from) FROM periods p WHERE p.ticket_id = e.ticket_id AND p.valid_from > e.created_at) AS response
  FROM elig e LEFT JOIN channels c ON c.channel_id = e.channel_id),
l AS (SELECT min(subject) OVER (PARTITION BY fsubject) AS subject,
        min(channel) OVER (PARTITION BY {_fold('channel')}) AS channel,
        CAST(floor(epoch(response - created_at) / 3600) AS BIGINT) AS h FROM a)
SELECT subject, channel, count(*) AS tickets, count(h) AS answered, avg(h) AS mean_hours,
  quantile_disc(h, 0.5) AS median_hours FROM l GROUP BY subject, channel"""

DAILY_OPEN_BACKLOG_SQL = _PERIODS + """, p AS (
  SELECT valid_from, valid_to, status NOT IN ('F', 'C') AS is_open,
    coalesce(lag(status) OVER (PARTITION BY ticket_id ORDER BY step) NOT IN ('F', 'C'), false) AS was_open
  FROM periods WHERE ticket_id IN (SELECT ticket_id FROM elig)),
days AS (
  SELECT CAST(unnest(generate_series((SELECT CAST(CAST(min(valid_from) AS DATE) AS TIMESTAMP) FROM p),
                                     TIMESTAMP '{as_of}', INTERVAL 1 DAY)) AS DATE) AS day),
moves AS (
  SELECT CAST(valid_from AS DATE) AS day, count(*) FILTER (WHERE is_open AND NOT was_open) AS o,
    count(*) FILTER (WHERE was_open AND NOT is_open) AS c FROM p GROUP BY 1),
ends AS (
  SELECT day, (SELECT count(*) FROM p WHERE is_open AND valid_from < day + INTERVAL 1 DAY
               AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)) AS open_at_end FROM days)
SELECT day, coalesce(o, 0) AS opened, coalesce(c, 0) AS closed, open_at_end
FROM ends LEFT JOIN moves USING (day) ORDER BY day"""

REPEAT_CONTACTS_SQL = f""", n AS (
  SELECT *, lead(created_at) OVER (PARTITION BY customer_id, fsubject ORDER BY created_at, ticket_id)
    <= created_at + INTERVAL 7 DAY AS again FROM elig)
SELECT min(subject) AS subject, count(*) AS tickets, count(*) FILTER (WHERE again) AS repeated,
  count(DISTINCT customer_id) FILTER (WHERE again) AS customers,
  {_rate('count(*) FILTER (WHERE again)', 'count(*)')} AS repeat_pct
FROM n GROUP BY fsubject"""

MONTHLY_REVENUE_BRIDGE_SQL = """, k AS (
  SELECT r.activation_date AS a, r.contacted, coalesce(t.monthly_price_cents, 0) AS price,
    CASE WHEN r.cancel_date <> DATE '0001-01-01' AND r.cancel_date <= DATE '{as_of}'
         THEN r.cancel_date END AS e
  FROM hist_rollup r LEFT JOIN contract_terms t ON t.contract_id = r.contract_id
  WHERE r.activation_date <= DATE '{as_of}'),
c AS (SELECT * FROM k WHERE e IS NULL OR e > a),
m AS (SELECT CAST(unnest(generate_series((SELECT CAST(date_trunc('month', min(a)) AS TIMESTAMP) FROM c),
                                         TIMESTAMP '{as_of}', INTERVAL 1 MONTH)) AS DATE) AS month),
s AS (
  SELECT month,
    sum(CASE WHEN a < month AND (e IS NULL OR e >= month) THEN price ELSE 0 END) AS opening_cents,
    sum(CASE WHEN date_trunc('month', a) = month THEN price ELSE 0 END) AS new_cents,
    sum(CASE WHEN date_trunc('month', e) = month THEN price ELSE 0 END) AS lost_cents,
    sum(CASE WHEN date_trunc('month', e) = month AND NOT contacted THEN price ELSE 0 END) AS quiet
  FROM m, c GROUP BY month)
SELECT month, CAST(opening_cents AS BIGINT) AS opening_cents, CAST(new_cents AS BIGINT) AS new_cents,
  CAST(lost_cents AS BIGINT) AS lost_cents, CAST(quiet AS BIGINT) AS lost_uncontacted_cents,
  CAST(opening_cents + new_cents - lost_cents AS BIGINT) AS closing_cents FROM s ORDER BY month"""

CHURN_BY_PLAN_AND_COMPANY_SQL = f""", r AS (
  SELECT k.*, coalesce(p.plan, 'Não informado') AS p, coalesce(o.company, 'Não informado') AS o,
    coalesce(t.monthly_price_cents, 0) AS price
  FROM churn_cohort k LEFT JOIN contract_terms t ON t.contract_id = k.contract_id
  LEFT JOIN plans p ON p.plan_id = t.plan_id LEFT JOIN companies o ON o.company_id = t.company_id),
l AS (SELECT *, min(p) OVER (PARTITION BY {_fold('p')}) AS plan,
             min(o) OVER (PARTITION BY {_fold('o')}) AS company FROM r)
SELECT CASE grouping(plan, company) WHEN 0 THEN 'plan_company' WHEN 1 THEN 'plan'
    WHEN 2 THEN 'company' ELSE 'total' END AS level, plan, company, count(*) AS contracts,
  count(*) FILTER (WHERE contacted) AS contacted, CAST(sum(ticket_count) AS BIGINT) AS ticket_count,
  count(*) FILTER (WHERE churned) AS churned,
  {_rate('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_pct,
  CAST(sum(CASE WHEN churned THEN price ELSE 0 END) AS BIGINT) AS lost_monthly_cents
FROM l GROUP BY CUBE (plan, company)"""

UPCOMING_CONTACT_LOAD_SQL = """, past AS (
  SELECT contract_id FROM hist_rollup
  WHERE activation_date BETWEEN DATE '{churn_lo}' AND DATE '{churn_hi}'),
rate AS (
  SELECT n, (SELECT count(*) FROM hist_pairs p WHERE p.days_after = n AND p.activation_date
             BETWEEN DATE '{churn_lo}' AND DATE '{churn_hi}')
    / nullif(CAST((SELECT count(*) FROM past) AS DOUBLE), 0) AS per_contract FROM range(30) g(n)),
d AS (SELECT CAST(DATE '{as_of}' + CAST(i AS INTEGER) AS DATE) AS day FROM range(1, 30) g(i)),
k AS (SELECT activation_date AS a FROM hist_rollup
      WHERE activation_date BETWEEN DATE '{as_of}' - 28 AND DATE '{as_of}')
SELECT day, count(k.a) AS contracts,
  CASE WHEN (SELECT count(*) FROM past) > 0 THEN coalesce(sum(per_contract), 0.0) END AS expected_tickets
FROM d LEFT JOIN k ON k.a >= day - 29 LEFT JOIN rate ON rate.n = date_diff('day', k.a, day)
GROUP BY day ORDER BY day"""

COHORT_CONTRACTS_SQL = "SELECT * FROM cohort"

FOLLOWUP_PAIRS_SQL = """SELECT contract_id, customer_id, activation_date, kind, neighborhood,
  ticket_id, subject_id, subject, channel_id, created_at, updated_at, status, protocol, days_after
FROM pairs"""

CONTRACT_CONTACT_ROLLUP_SQL = """SELECT contract_id, customer_id, activation_date, kind,
  ticket_count, first_contact_at, days_to_first, contacted FROM rollup"""

KPI_SUMMARY_SQL = f"""
, both_rolled AS (
  SELECT *, activation_date >= DATE '{{cur_lo}}' AS is_current FROM rolled
  WHERE status IS NOT NULL AND status <> 'P'
    AND activation_date BETWEEN DATE '{{prev_lo}}' AND DATE '{{as_of}}'),
delays AS (
  SELECT CAST(date_diff('day', activation_date, CAST(min(first_contact_at) AS DATE)) AS BIGINT) d
  FROM both_rolled WHERE is_current AND contacted GROUP BY customer_id, activation_date),
t AS (
  SELECT
    CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS activations,
    CAST(count(*) FILTER (WHERE is_current AND kind = 'I') AS BIGINT) AS installs,
    CAST(count(*) FILTER (WHERE is_current AND kind = 'M') AS BIGINT) AS moves,
    CAST(count(DISTINCT customer_id) FILTER (WHERE is_current AND contacted) AS BIGINT)
      AS contacted,
    CAST(coalesce(sum(ticket_count) FILTER (WHERE is_current), 0) AS BIGINT) AS ticket_count,
    CAST(count(*) FILTER (WHERE NOT is_current) AS BIGINT) AS prev_activations,
    CAST(count(DISTINCT customer_id) FILTER (WHERE NOT is_current AND contacted) AS BIGINT)
      AS prev_contacted,
    CAST(coalesce(sum(ticket_count) FILTER (WHERE NOT is_current), 0) AS BIGINT) AS prev_tickets
  FROM both_rolled),
m AS (SELECT round(CAST(sum(d) AS DECIMAL(38, 10)) / count(d), 4) AS mean4 FROM delays)
SELECT activations, installs, moves, contacted, activations - contacted AS uncontacted,
  {_rate('contacted', 'activations')} AS contact_pct, ticket_count,
  coalesce({_r1('mean4')}, 0.0) AS avg_days_to_first, CAST({{w}} AS BIGINT) AS window_days,
  {_r1('(activations - prev_activations) / nullif(prev_activations, 0) * 100')}
    AS delta_activations_pct,
  CASE WHEN prev_activations > 0 THEN {_r1(_rate('contacted', 'activations') + ' - '
                                          + _rate('prev_contacted', 'prev_activations'))}
  END AS delta_contact_pp,
  {_r1('(ticket_count - prev_tickets) / nullif(prev_tickets, 0) * 100')} AS delta_tickets_pct,
  prev_activations, {_rate('prev_contacted', 'prev_activations')} AS prev_contact_pct
FROM t, m"""

TOP_CONTACT_REASONS_SQL = """SELECT min(subject) AS subject, CAST(count(*) AS BIGINT) AS ticket_count
FROM pairs GROUP BY fsubject ORDER BY ticket_count DESC, subject LIMIT 12"""

FIRST_CONTACT_DISTRIBUTION_SQL = """, g AS (
  SELECT date_diff('day', activation_date, CAST(min(created_at) AS DATE)) AS d
  FROM pairs GROUP BY customer_id, activation_date),
b AS (SELECT CASE WHEN d = 0 THEN 1 WHEN d <= 3 THEN 2 WHEN d <= 7 THEN 3 WHEN d <= 14 THEN 4
                  WHEN d <= 21 THEN 5 ELSE 6 END AS bucket_order FROM g)
SELECT CAST(bucket_order AS BIGINT) AS bucket_order,
  CASE bucket_order WHEN 1 THEN 'Dia 0' WHEN 2 THEN '1–3 dias' WHEN 3 THEN '4–7 dias'
    WHEN 4 THEN '8–14 dias' WHEN 5 THEN '15–21 dias' ELSE '22–30 dias' END AS bucket,
  CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY bucket_order ORDER BY bucket_order"""

CONTACT_SUBJECTS_SQL = """SELECT min(subject) AS subject FROM pairs GROUP BY fsubject
ORDER BY fsubject"""

WORKLIST_PAGE_SQL = """SELECT contract_id, customer_id, name, mobile_phone, phone,
  activation_date, kind, ticket_count, first_contact_at, days_to_first
FROM rollup ORDER BY ticket_count DESC, activation_date DESC, contract_id LIMIT 25 OFFSET 0"""

WORKLIST_COUNT_SQL = """SELECT CAST(count(*) AS BIGINT) AS total, CAST(1 AS BIGINT) AS page,
  CAST(greatest(1, ceil(count(*) / 25.0)) AS BIGINT) AS pages FROM rollup"""

CUSTOMER_TIMELINE_SQL = f"""SELECT ticket_id, created_at, status, protocol, subject, days_after,
  {_STATUS_LABEL} AS status_label
FROM pairs WHERE customer_id = {{customer_id}} ORDER BY created_at, ticket_id, days_after"""

WEEKLY_CONTACT_TREND_SQL = f"""SELECT CAST(yearweek(activation_date) AS VARCHAR) AS year_week,
  min(activation_date) AS first_activation, CAST(count(*) AS BIGINT) AS activations,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  {_rate('count(*) FILTER (WHERE contacted)', 'count(*)')} AS contact_pct
FROM hist_rollup
WHERE activation_date BETWEEN DATE '{{trend_lo}}' AND DATE '{{trend_hi}}'
GROUP BY 1 ORDER BY 1"""

WEEKLY_TREND_FULL_HISTORY_SQL = f"""SELECT CAST(yearweek(activation_date) AS VARCHAR) AS year_week,
  min(activation_date) AS first_activation, CAST(count(*) AS BIGINT) AS activations,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  {_rate('count(*) FILTER (WHERE contacted)', 'count(*)')} AS contact_pct
FROM hist_rollup WHERE activation_date <= DATE '{{hist_hi}}'
GROUP BY 1 ORDER BY 1"""

CHURN_BY_CONTACT_SQL = f""", t AS (
  SELECT CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted_total,
    CAST(count(*) FILTER (WHERE contacted AND churned) AS BIGINT) AS contacted_churned,
    CAST(count(*) FILTER (WHERE NOT contacted) AS BIGINT) AS uncontacted_total,
    CAST(count(*) FILTER (WHERE NOT contacted AND churned) AS BIGINT) AS uncontacted_churned
  FROM churn_cohort)
SELECT *, {_rate('contacted_churned', 'contacted_total')} AS contacted_churn_pct,
  {_rate('uncontacted_churned', 'uncontacted_total')} AS uncontacted_churn_pct FROM t"""

TECHNICIAN_RANKING_SQL = f"""SELECT min(k.technician) AS technician,
  CAST(count(*) AS BIGINT) AS ticket_count,
  CAST(count(DISTINCT p.customer_id) AS BIGINT) AS customers
FROM pairs p JOIN known_installer k ON k.customer_id = p.customer_id
GROUP BY {_fold('k.technician')}
ORDER BY ticket_count DESC, technician NULLS LAST LIMIT 10"""

RESOLUTION_TIME_DISTRIBUTION_SQL = """, h AS (
  SELECT date_sub('hour', created_at, updated_at) AS h FROM pairs
  WHERE status = 'F' AND updated_at IS NOT NULL),
b AS (SELECT CASE WHEN h <= 4 THEN 1 WHEN h <= 24 THEN 2 WHEN h <= 72 THEN 3 WHEN h <= 168 THEN 4
                  ELSE 5 END AS bucket_order FROM h WHERE h >= 0)
SELECT CAST(bucket_order AS BIGINT) AS bucket_order,
  CASE bucket_order WHEN 1 THEN '≤ 4h' WHEN 2 THEN '4–24h' WHEN 3 THEN '1–3 dias'
    WHEN 4 THEN '3–7 dias' ELSE '> 7 dias' END AS bucket,
  CAST(count(*) AS BIGINT) AS n
FROM b GROUP BY bucket_order ORDER BY bucket_order"""

TOP_NEIGHBORHOODS_SQL = f""", l AS (SELECT {_NEIGHBORHOOD_LABEL} AS label FROM pairs)
SELECT min(label) AS neighborhood, CAST(count(*) AS BIGINT) AS ticket_count
FROM l WHERE label IS NOT NULL GROUP BY {_fold('label')}
ORDER BY ticket_count DESC, neighborhood LIMIT 10"""

CHANNEL_MIX_SQL = f""", l AS (SELECT {_CHANNEL_TEXT} AS channel
  FROM pairs p LEFT JOIN chan c ON c.channel_id = p.channel_id)
SELECT min(channel) AS channel, CAST(count(*) AS BIGINT) AS ticket_count
FROM l GROUP BY {_fold('channel')} ORDER BY ticket_count DESC, channel"""

WORKLIST_EXPORT_CSV_SQL = """SELECT contract_id, customer_id, name,
  coalesce(nullif(mobile_phone, ''), nullif(phone, ''), '') AS phone,
  strftime(activation_date, '%Y-%m-%d') AS activation_date,
  CASE kind WHEN 'I' THEN 'Instalação' WHEN 'M' THEN 'Mud. Endereço' ELSE kind END AS kind_label,
  ticket_count,
  coalesce(strftime(first_contact_at, '%Y-%m-%d %H:%M:%S'), '') AS first_contact,
  coalesce(CAST(days_to_first AS VARCHAR), '') AS days_to_first
FROM rollup ORDER BY ticket_count DESC, activation_date DESC, contract_id"""

WORKLIST_EXPORT_JSON_SQL = """SELECT contract_id, customer_id, name, mobile_phone, phone,
  strftime(activation_date, '%Y-%m-%d') AS activation_date, kind, ticket_count,
  strftime(first_contact_at, '%Y-%m-%d %H:%M:%S') AS first_contact_at, days_to_first
FROM rollup ORDER BY ticket_count DESC, activation_date DESC, contract_id"""

UNCONTACTED_CONTRACTS_SQL = """SELECT contract_id, customer_id, name,
  coalesce(nullif(mobile_phone, ''), nullif(phone, ''), '') AS preferred_phone,
  activation_date, kind, neighborhood
FROM rollup WHERE NOT contacted ORDER BY activation_date, contract_id"""

CONTACT_TARGET_SQL = f""", t AS (
  SELECT count(*) AS activations,
    count(DISTINCT customer_id) FILTER (WHERE contacted) AS contacted FROM rollup),
p AS (SELECT {_rate('contacted', 'activations')} AS contact_pct FROM t)
SELECT contact_pct, CAST({{target_pct}} AS DOUBLE) AS target_pct,
  {_r1('contact_pct - ' + '{target_pct}')} AS gap_pp, contact_pct >= {{target_pct}} AS reached
FROM p"""

SUBJECT_CHANNEL_MATRIX_SQL = f""", l AS (SELECT p.subject, p.fsubject,
  {_CHANNEL_TEXT} AS channel FROM pairs p LEFT JOIN chan c ON c.channel_id = p.channel_id)
SELECT min(subject) AS subject, min(channel) AS channel, CAST(count(*) AS BIGINT) AS ticket_count
FROM l GROUP BY fsubject, {_fold('channel')}"""

TICKETS_PER_CONTRACT_HISTOGRAM_SQL = """SELECT ticket_count, CAST(count(*) AS BIGINT) AS contracts
FROM rollup GROUP BY ticket_count ORDER BY ticket_count"""

DAYS_AFTER_HISTOGRAM_SQL = """SELECT days_after, CAST(count(*) AS BIGINT) AS ticket_count,
  CAST(count(DISTINCT contract_id) AS BIGINT) AS contracts FROM pairs
GROUP BY days_after ORDER BY days_after"""

_FIRST_PAIR = """, f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY contract_id
                                              ORDER BY created_at, ticket_id) AS rn FROM pairs)
  WHERE rn = 1)"""

FIRST_CONTACT_CHANNEL_MIX_SQL = _FIRST_PAIR + f""",
l AS (SELECT {_CHANNEL_TEXT} AS channel FROM f LEFT JOIN chan c ON c.channel_id = f.channel_id)
SELECT min(channel) AS channel, CAST(count(*) AS BIGINT) AS contracts FROM l
GROUP BY {_fold('channel')} ORDER BY contracts DESC, channel"""

FIRST_CONTACT_SUBJECT_RANKING_SQL = _FIRST_PAIR + f""",
g AS (SELECT min(subject) AS subject, CAST(count(*) AS BIGINT) AS contracts FROM f
      GROUP BY fsubject)
SELECT subject, contracts, {_rate('contracts', '(SELECT count(*) FROM f)')} AS share_pct
FROM g ORDER BY contracts DESC, subject"""

OPEN_FOLLOWUP_TICKETS_SQL = f"""SELECT contract_id, customer_id, ticket_id, subject, status,
  {_STATUS_LABEL} AS status_label, created_at,
  CAST(date_diff('day', CAST(created_at AS DATE), DATE '{{as_of}}') AS BIGINT) AS age_days
FROM pairs WHERE status NOT IN ('F', 'C') ORDER BY age_days DESC, ticket_id, contract_id"""

TICKET_STATUS_MIX_SQL = f"""SELECT status, {_STATUS_LABEL} AS status_label,
  CAST(count(*) AS BIGINT) AS ticket_count FROM pairs GROUP BY status
ORDER BY ticket_count DESC, status"""

RESOLUTION_TIME_BY_SUBJECT_SQL = """, h AS (
  SELECT subject, fsubject, date_sub('hour', created_at, updated_at) AS h FROM pairs
  WHERE status = 'F' AND updated_at IS NOT NULL)
SELECT min(subject) AS subject, CAST(count(*) AS BIGINT) AS n, avg(h) AS mean_hours,
  CAST(max(h) AS BIGINT) AS max_hours, CAST(count(*) FILTER (WHERE h <= 4) AS BIGINT) AS within_4h
FROM h WHERE h >= 0 GROUP BY fsubject"""

CHURN_BY_TICKET_COUNT_SQL = f"""SELECT ticket_count, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  {_rate('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_pct
FROM churn_cohort GROUP BY ticket_count ORDER BY ticket_count"""

CHURN_BY_ACTIVATION_MONTH_SQL = f"""SELECT date_trunc('month', activation_date)::DATE
    AS activation_month, contacted, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  {_rate('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_pct
FROM hist_churn GROUP BY 1, 2 ORDER BY 1, 2"""

CHURN_BY_NEIGHBORHOOD_SQL = f""", l AS (SELECT *, {_NEIGHBORHOOD_LABEL} AS label FROM churn_cohort)
SELECT min(label) AS neighborhood, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  CAST(count(*) FILTER (WHERE contacted AND churned) AS BIGINT) AS contacted_churned,
  {_rate('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_pct
FROM l GROUP BY {_fold('label')}"""

CHURN_BY_INSTALLER_SQL = f""", l AS (
  SELECT r.*, k.technician FROM churn_cohort r LEFT JOIN known_installer k
  ON k.customer_id = r.customer_id)
SELECT min(technician) AS technician, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  {_rate('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_pct
FROM l GROUP BY {_fold('technician')}"""

FAIR_INSTALLER_COMPARISON_SQL = f""", r AS (
  SELECT k.churned, {_fold("coalesce(p.plan, 'Não informado')")} AS plan, i.technician
  FROM churn_cohort k LEFT JOIN contract_terms t ON t.contract_id = k.contract_id
  LEFT JOIN plans p ON p.plan_id = t.plan_id LEFT JOIN known_installer i ON i.customer_id = k.customer_id),
rate AS (SELECT plan, CAST(count(*) FILTER (WHERE churned) AS DOUBLE) / count(*) AS rate FROM r GROUP BY plan),
s AS (SELECT min(technician) AS technician, count(*) AS contracts, count(*) FILTER (WHERE churned) AS churned,
        sum(rate) AS expected
      FROM r JOIN rate ON rate.plan = r.plan WHERE technician IS NOT NULL GROUP BY {_fold('technician')})
SELECT *, (churned + 10) / (expected + 10) AS adjusted_ratio FROM s"""

UNUSUAL_INTAKE_DAYS_SQL = """, g AS (
  SELECT CAST(created_at AS DATE) AS day, fsubject AS k, subject FROM elig
  UNION ALL SELECT CAST(created_at AS DATE), NULL, NULL FROM elig),
names AS (SELECT k, min(subject) AS subject FROM g GROUP BY k),
days AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS day FROM g),
c AS (SELECT d.day, n.k, n.subject, count(g.day) AS tickets FROM days d CROSS JOIN names n
      LEFT JOIN g ON g.day = d.day AND g.k IS NOT DISTINCT FROM n.k GROUP BY d.day, n.k, n.subject),
p AS (SELECT a.day, a.k, a.subject, a.tickets, b.tickets AS past FROM c a JOIN c b ON a.k IS NOT DISTINCT FROM b.k
      AND b.day < a.day AND b.day >= a.day - 182 AND (a.day - b.day) % 7 = 0),
e AS (SELECT day, k, median(past) AS expected FROM p GROUP BY day, k HAVING count(*) = 26),
s AS (SELECT p.day, p.subject, p.tickets, e.expected, greatest(median(abs(p.past - e.expected)), 1.0) AS spread
      FROM p JOIN e ON e.day = p.day AND e.k IS NOT DISTINCT FROM p.k GROUP BY ALL)
SELECT *, tickets > expected + 6 * spread AS unusual FROM s"""

OVERDUE_TICKET_STREAM_SQL = """, s AS (
  SELECT ticket_id, min(changed_at) AS opened_at, min(changed_at) + INTERVAL 24 HOUR AS due_at,
    min(changed_at) FILTER (WHERE status IN ('F', 'C')) AS closed_at
  FROM ticket_status_log GROUP BY ticket_id)
SELECT * FROM s WHERE closed_at > due_at
  OR (closed_at IS NULL AND due_at < (SELECT max(changed_at) FROM ticket_status_log))"""

ANONYMOUS_CONTRACT_DATASET_SQL = f""", l AS (
  SELECT *, CAST(date_trunc('quarter', activation_date) AS DATE) AS activation_quarter,
    {_NEIGHBORHOOD_LABEL} AS label FROM hist_rollup),
n AS (SELECT *, min(label) OVER (PARTITION BY {_fold('label')}) AS place,
        count(*) OVER (PARTITION BY activation_quarter, kind, {_fold('label')}) AS n FROM l),
m AS (SELECT * REPLACE (CASE WHEN n >= 5 THEN place END AS neighborhood) FROM n),
k AS (SELECT *, count(*) OVER (PARTITION BY activation_quarter, kind, neighborhood) AS left_over FROM m)
SELECT activation_quarter, kind, neighborhood, least(ticket_count, 5) AS ticket_count, days_to_first,
  coalesce(cancel_date <> DATE '0001-01-01' AND cancel_date > activation_date, false) AS churned
FROM k WHERE left_over >= 5"""

CHURN_EXCLUSION_AUDIT_SQL = """, o AS (
  SELECT customer_id, CAST(opened_at AS DATE) AS d, count(*) AS orders FROM work_orders
  WHERE subject_id = 313 GROUP BY 1, 2)
SELECT b.contract_id, b.customer_id, b.activation_date, CAST(o.orders AS BIGINT) AS orders
FROM base_contracts b JOIN o ON o.customer_id = b.customer_id AND o.d = b.activation_date
WHERE b.activation_date BETWEEN DATE '{churn_lo}' AND DATE '{churn_hi}'"""

CHURN_BY_FIRST_CONTACT_CHANNEL_SQL = f""", f AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.contract_id
                                                ORDER BY p.created_at, p.ticket_id) AS rn
                 FROM all_pairs p JOIN churn_cohort c ON c.contract_id = p.contract_id)
  WHERE rn = 1),
l AS (SELECT {_CHANNEL_TEXT} AS channel, k.churned FROM f
      JOIN churn_cohort k ON k.contract_id = f.contract_id
      LEFT JOIN chan c ON c.channel_id = f.channel_id)
SELECT min(channel) AS channel, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE churned) AS BIGINT) AS churned,
  {_rate('count(*) FILTER (WHERE churned)', 'count(*)')} AS churn_pct
FROM l GROUP BY {_fold('channel')} ORDER BY contracts DESC, channel"""

CONTACT_RATE_BY_NEIGHBORHOOD_SQL = f""", l AS (SELECT *, {_NEIGHBORHOOD_LABEL} AS label FROM rollup)
SELECT min(label) AS neighborhood, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  {_rate('count(*) FILTER (WHERE contacted)', 'count(*)')} AS contact_pct,
  CAST(sum(ticket_count) AS BIGINT) AS ticket_count
FROM l GROUP BY {_fold('label')}"""

CONTACT_RATE_BY_KIND_SQL = f"""SELECT kind, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  {_rate('count(*) FILTER (WHERE contacted)', 'count(*)')} AS contact_pct,
  CAST(sum(ticket_count) AS BIGINT) AS ticket_count,
  {_r1('avg(days_to_first)')} AS avg_days_to_first
FROM rollup GROUP BY kind ORDER BY kind"""

INSTALLER_SCORECARD_SQL = f""", l AS (
  SELECT r.*, k.technician FROM rollup r JOIN known_installer k ON k.customer_id = r.customer_id)
SELECT min(technician) AS technician, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
  CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE contacted) AS BIGINT) AS contacted,
  {_rate('count(*) FILTER (WHERE contacted)', 'count(*)')} AS contact_pct,
  CAST(sum(ticket_count) AS BIGINT) AS ticket_count
FROM l GROUP BY {_fold('technician')}"""

INSTALLER_COVERAGE_SQL = """, l AS (
  SELECT r.*, i.customer_id IS NOT NULL AS has_installer,
         e.employee_id IS NOT NULL AS known
  FROM rollup r LEFT JOIN installer i ON i.customer_id = r.customer_id
  LEFT JOIN employees e ON e.employee_id = i.technician_id)
SELECT CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE known) AS BIGINT) AS with_installer,
  CAST(count(*) FILTER (WHERE has_installer AND NOT known) AS BIGINT) AS unknown_installer,
  CAST(count(*) FILTER (WHERE NOT has_installer) AS BIGINT) AS no_installer,
  CAST(coalesce(sum(ticket_count) FILTER (WHERE known), 0) AS BIGINT) AS pairs_covered,
  CAST(coalesce(sum(ticket_count), 0) AS BIGINT) AS pairs_total
FROM l"""

TOP_FOLLOWUP_CUSTOMERS_SQL = """SELECT customer_id, min(name) AS name,
  CAST(count(DISTINCT contract_id) AS BIGINT) AS contracts,
  CAST(count(*) AS BIGINT) AS ticket_count, CAST(count(DISTINCT ticket_id) AS BIGINT) AS tickets
FROM pairs GROUP BY customer_id ORDER BY ticket_count DESC, customer_id LIMIT 20"""

CUSTOMER_CONTACT_SUMMARY_SQL = """, t AS (
  SELECT customer_id, count(DISTINCT ticket_id) AS tickets FROM pairs GROUP BY customer_id)
SELECT r.customer_id, min(r.name) AS name, CAST(count(*) AS BIGINT) AS contracts,
  CAST(count(*) FILTER (WHERE r.contacted) AS BIGINT) AS contacted_contracts,
  CAST(sum(r.ticket_count) AS BIGINT) AS ticket_count,
  CAST(coalesce(min(t.tickets), 0) AS BIGINT) AS tickets,
  min(r.first_contact_at) AS first_contact_at, sum(r.ticket_count) > 0 AS contacted
FROM rollup r LEFT JOIN t ON t.customer_id = r.customer_id GROUP BY r.customer_id"""

SUBJECT_CONTACT_RATE_SQL = f"""SELECT min(subject) AS subject,
  CAST(count(DISTINCT contract_id) AS BIGINT) AS contracts,
  CAST(count(*) AS BIGINT) AS ticket_count,
  {_rate('count(DISTINCT contract_id)', '(SELECT count(*) FROM cohort)')} AS contract_pct
FROM pairs GROUP BY fsubject"""

ELIGIBLE_SUBJECTS_SQL = "SELECT subject_id, subject, eligible, installation FROM subj"

TICKET_CURRENT_STATE_SQL = "SELECT * FROM cur_tickets"

LATEST_INSTALLER_PER_CUSTOMER_SQL = """SELECT i.customer_id, i.work_order_id, i.technician_id,
  e.name AS technician, i.opened_at
FROM installer i LEFT JOIN employees e ON e.employee_id = i.technician_id"""

TEST_ACCOUNT_AUDIT_SQL = f""", n AS (SELECT customer_id, count(*) AS contracts FROM contracts
  GROUP BY customer_id)
SELECT c.customer_id, c.name, CAST(coalesce(n.contracts, 0) AS BIGINT) AS contracts
FROM customers c LEFT JOIN n ON n.customer_id = c.customer_id
WHERE c.name IS NOT NULL AND contains({_fold('c.name')}, 'TESTE')"""

NEIGHBORHOOD_SPELLINGS_SQL = f""", l AS (SELECT neighborhood, {_NEIGHBORHOOD_LABEL} AS label
  FROM contracts)
SELECT min(label) AS neighborhood, CAST(count(DISTINCT neighborhood) AS BIGINT) AS spellings,
  CAST(count(*) AS BIGINT) AS contracts
FROM l WHERE label IS NOT NULL GROUP BY {_fold('label')}"""

TICKET_VERSION_AUDIT_SQL = """, d AS (SELECT DISTINCT * FROM tickets),
v AS (SELECT ticket_id, count(*) AS versions FROM d GROUP BY ticket_id),
s AS (SELECT ticket_id, list_sort(list(DISTINCT status)) AS statuses FROM tickets
      GROUP BY ticket_id)
SELECT t.ticket_id, CAST(count(*) AS BIGINT) AS rows, CAST(min(v.versions) AS BIGINT) AS versions,
  min(t.updated_at) AS first_updated_at, max(t.updated_at) AS last_updated_at,
  min(c.status) AS current_status, min(s.statuses) AS statuses
FROM tickets t JOIN v ON v.ticket_id = t.ticket_id JOIN cur_tickets c ON c.ticket_id = t.ticket_id
JOIN s ON s.ticket_id = t.ticket_id
GROUP BY t.ticket_id HAVING count(*) > 1"""

TICKET_QUARANTINE_SQL = """SELECT t.*, CASE
    WHEN c.customer_id IS NULL THEN 'orphan_customer'
    WHEN s.subject_id IS NULL OR s.subject IS NULL THEN 'unknown_subject'
    WHEN t.updated_at < t.created_at THEN 'negative_duration' END AS reason
FROM cur_tickets t LEFT JOIN customers c ON c.customer_id = t.customer_id
LEFT JOIN subjects s ON s.subject_id = t.subject_id
WHERE c.customer_id IS NULL OR s.subject_id IS NULL OR s.subject IS NULL
   OR t.updated_at < t.created_at"""

SOURCE_QUALITY_CHECKS_SQL = """, k AS (
  SELECT
    count(*) FILTER (WHERE c.customer_id IS NULL) AS orphan_customer,
    count(*) FILTER (WHERE k.activation_date IS NULL) AS null_activation,
    count(*) FILTER (WHERE k.activation_date > DATE '{as_of}') AS future_activation,
    count(*) FILTER (WHERE k.cancel_date = DATE '0001-01-01') AS sentinel_cancel,
    count(*) FILTER (WHERE k.cancel_date <> DATE '0001-01-01'
                       AND k.cancel_date < k.activation_date) AS cancel_before_activation,
    count(*) FILTER (WHERE k.status IS NULL) AS null_status,
    count(*) FILTER (WHERE k.kind IS NULL OR k.kind NOT IN ('I', 'M')) AS unknown_kind
  FROM contracts k LEFT JOIN customers c ON c.customer_id = k.customer_id),
tv AS (
  SELECT (SELECT count(*) FROM tickets) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets))
           AS repeated_row,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets))
           - (SELECT count(DISTINCT ticket_id) FROM tickets) AS superseded_version),
tc AS (
  SELECT
    count(*) FILTER (WHERE c.customer_id IS NULL) AS orphan_customer,
    count(*) FILTER (WHERE s.subject_id IS NULL) AS unknown_subject,
    count(*) FILTER (WHERE h.channel_id IS NULL) AS unknown_channel,
    count(*) FILTER (WHERE t.updated_at < t.created_at) AS negative_duration
  FROM cur_tickets t LEFT JOIN customers c ON c.customer_id = t.customer_id
  LEFT JOIN subjects s ON s.subject_id = t.subject_id
  LEFT JOIN channels h ON h.channel_id = t.channel_id),
cu AS (
  SELECT count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE name IS NOT NULL AND contains(FOLDNAME, 'TESTE')) AS test_account
  FROM customers),
wo AS (
  SELECT count(*) FILTER (WHERE w.technician_id IS NULL OR w.technician_id = 0)
           AS unassigned_technician,
    count(*) FILTER (WHERE w.technician_id > 0 AND e.employee_id IS NULL) AS unknown_technician
  FROM work_orders w LEFT JOIN employees e ON e.employee_id = w.technician_id)
SELECT 'contracts' AS "table", "check", CAST(violations AS BIGINT) AS violations
  FROM (UNPIVOT k ON COLUMNS(*) INTO NAME "check" VALUE violations)
UNION ALL SELECT 'tickets', "check", CAST(violations AS BIGINT)
  FROM (UNPIVOT tv ON COLUMNS(*) INTO NAME "check" VALUE violations)
UNION ALL SELECT 'tickets', "check", CAST(violations AS BIGINT)
  FROM (UNPIVOT tc ON COLUMNS(*) INTO NAME "check" VALUE violations)
UNION ALL SELECT 'customers', "check", CAST(violations AS BIGINT)
  FROM (UNPIVOT cu ON COLUMNS(*) INTO NAME "check" VALUE violations)
UNION ALL SELECT 'work_orders', "check", CAST(violations AS BIGINT)
  FROM (UNPIVOT wo ON COLUMNS(*) INTO NAME "check" VALUE violations)""".replace(
    "FOLDNAME", _fold("name"))

CHURN_FEATURE_TABLE_SQL = _PERIODS + """, snapshots AS (
  SELECT h.contract_id, h.customer_id, h.activation_date, h.cancel_date, h.churned, CAST(s.at AS DATE) AS snapshot_date
  FROM hist_churn h, (SELECT unnest(generate_series(DATE '1990-01-01', DATE '{hist_hi}', INTERVAL 1 MONTH)) AS at) s
  WHERE s.at > h.activation_date AND (NOT h.churned OR s.at <= h.cancel_date)
    AND (h.churned OR h.cancel_date IS NULL OR h.cancel_date = DATE '0001-01-01')),
known AS (
  SELECT s.contract_id, s.snapshot_date, count(*) AS tickets,
    count(*) FILTER (WHERE e.created_at >= s.snapshot_date - INTERVAL 30 DAY) AS tickets_30d,
    count(*) FILTER (WHERE p.ticket_id IS NOT NULL AND coalesce(p.status, '') NOT IN ('F', 'C')) AS open_tickets,
    max(CAST(e.created_at AS DATE)) AS latest
  FROM snapshots s JOIN elig e ON e.customer_id = s.customer_id AND e.created_at >= s.activation_date
    AND e.created_at < s.snapshot_date
  LEFT JOIN periods p ON p.ticket_id = e.ticket_id AND p.valid_from < s.snapshot_date
    AND (p.valid_to IS NULL OR p.valid_to >= s.snapshot_date)
  GROUP BY s.contract_id, s.snapshot_date),
repaired AS (
  SELECT s.contract_id, s.snapshot_date, count(*) AS repairs
  FROM snapshots s JOIN work_orders w ON w.customer_id = s.customer_id AND w.opened_at >= s.activation_date
    AND w.opened_at < s.snapshot_date
  LEFT JOIN subj j ON j.subject_id = w.subject_id
  WHERE w.subject_id <> 313 AND NOT coalesce(j.installation, false)
  GROUP BY s.contract_id, s.snapshot_date)
SELECT s.contract_id, s.snapshot_date, date_diff('day', s.activation_date, s.snapshot_date) AS age_days,
  coalesce(k.tickets, 0) AS tickets, coalesce(k.tickets_30d, 0) AS tickets_30d, coalesce(k.open_tickets, 0) AS open_tickets,
  date_diff('day', k.latest, s.snapshot_date) AS days_since_ticket, coalesce(r.repairs, 0) AS repairs,
  s.churned AND date_diff('day', s.snapshot_date, s.cancel_date) < 30 AS churned_30d
FROM snapshots s LEFT JOIN known k USING (contract_id, snapshot_date) LEFT JOIN repaired r USING (contract_id, snapshot_date)"""

REFERENCE_QUERIES = {
    "cohort_contracts": COHORT_CONTRACTS_SQL,
    "followup_pairs": FOLLOWUP_PAIRS_SQL,
    "contract_contact_rollup": CONTRACT_CONTACT_ROLLUP_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "top_contact_reasons": TOP_CONTACT_REASONS_SQL,
    "first_contact_distribution": FIRST_CONTACT_DISTRIBUTION_SQL,
    "contact_subjects": CONTACT_SUBJECTS_SQL,
    "contract_worklist_page": WORKLIST_PAGE_SQL,
    "worklist_count": WORKLIST_COUNT_SQL,
    "customer_timeline": CUSTOMER_TIMELINE_SQL,
    "weekly_contact_trend": WEEKLY_CONTACT_TREND_SQL,
    "weekly_trend_full_history": WEEKLY_TREND_FULL_HISTORY_SQL,
    "churn_by_contact": CHURN_BY_CONTACT_SQL,
    "technician_ranking": TECHNICIAN_RANKING_SQL,
    "resolution_time_distribution": RESOLUTION_TIME_DISTRIBUTION_SQL,
    "top_neighborhoods": TOP_NEIGHBORHOODS_SQL,
    "channel_mix": CHANNEL_MIX_SQL,
    "worklist_export_csv": WORKLIST_EXPORT_CSV_SQL,
    "worklist_export_json": WORKLIST_EXPORT_JSON_SQL,
    "uncontacted_contracts": UNCONTACTED_CONTRACTS_SQL,
    "contact_target": CONTACT_TARGET_SQL,
    "subject_channel_matrix": SUBJECT_CHANNEL_MATRIX_SQL,
    "tickets_per_contract_histogram": TICKETS_PER_CONTRACT_HISTOGRAM_SQL,
    "days_after_histogram": DAYS_AFTER_HISTOGRAM_SQL,
    "first_contact_channel_mix": FIRST_CONTACT_CHANNEL_MIX_SQL,
    "first_contact_subject_ranking": FIRST_CONTACT_SUBJECT_RANKING_SQL,
    "open_followup_tickets": OPEN_FOLLOWUP_TICKETS_SQL,
    "ticket_status_mix": TICKET_STATUS_MIX_SQL,
    "resolution_time_by_subject": RESOLUTION_TIME_BY_SUBJECT_SQL,
    "churn_by_ticket_count": CHURN_BY_TICKET_COUNT_SQL,
    "churn_by_activation_month": CHURN_BY_ACTIVATION_MONTH_SQL,
    "churn_by_neighborhood": CHURN_BY_NEIGHBORHOOD_SQL,
    "churn_by_installer": CHURN_BY_INSTALLER_SQL,
    "fair_installer_comparison": FAIR_INSTALLER_COMPARISON_SQL,
    "unusual_intake_days": UNUSUAL_INTAKE_DAYS_SQL,
    "overdue_ticket_stream": OVERDUE_TICKET_STREAM_SQL,
    "anonymous_contract_dataset": ANONYMOUS_CONTRACT_DATASET_SQL,
    "churn_exclusion_audit": CHURN_EXCLUSION_AUDIT_SQL,
    "churn_by_first_contact_channel": CHURN_BY_FIRST_CONTACT_CHANNEL_SQL,
    "contact_rate_by_neighborhood": CONTACT_RATE_BY_NEIGHBORHOOD_SQL,
    "contact_rate_by_kind": CONTACT_RATE_BY_KIND_SQL,
    "installer_scorecard": INSTALLER_SCORECARD_SQL,
    "installer_coverage": INSTALLER_COVERAGE_SQL,
    "top_followup_customers": TOP_FOLLOWUP_CUSTOMERS_SQL,
    "customer_contact_summary": CUSTOMER_CONTACT_SUMMARY_SQL,
    "subject_contact_rate": SUBJECT_CONTACT_RATE_SQL,
    "eligible_subjects": ELIGIBLE_SUBJECTS_SQL,
    "ticket_current_state": TICKET_CURRENT_STATE_SQL,
    "latest_installer_per_customer": LATEST_INSTALLER_PER_CUSTOMER_SQL,
    "test_account_audit": TEST_ACCOUNT_AUDIT_SQL,
    "neighborhood_spellings": NEIGHBORHOOD_SPELLINGS_SQL,
    "ticket_version_audit": TICKET_VERSION_AUDIT_SQL,
    "ticket_quarantine": TICKET_QUARANTINE_SQL,
    "source_quality_checks": SOURCE_QUALITY_CHECKS_SQL,
    "ticket_status_history": TICKET_STATUS_HISTORY_SQL,
    "churn_feature_table": CHURN_FEATURE_TABLE_SQL,
    "reopened_tickets": REOPENED_TICKETS_SQL,
    "status_flow": STATUS_FLOW_SQL,
    "ticket_first_response": TICKET_FIRST_RESPONSE_SQL,
    "daily_open_backlog": DAILY_OPEN_BACKLOG_SQL,
    "repeat_contacts": REPEAT_CONTACTS_SQL,
    "monthly_revenue_bridge": MONTHLY_REVENUE_BRIDGE_SQL,
    "churn_by_plan_and_company": CHURN_BY_PLAN_AND_COMPANY_SQL,
    "upcoming_contact_load": UPCOMING_CONTACT_LOAD_SQL,
}


def render(name: str, as_of: dt.date | str, window_days: int, customer_id: int = 0,
           target_pct: float = 0.0) -> str:
    """The reference SQL of report ``name`` for one reporting date and window."""
    d, w = as_date(as_of), normalize_window(window_days)
    trend, churn, hist = trend_period(d, w), churn_period(d), matured_history(d)
    values = {
        "as_of": d.isoformat(), "w": w,
        "cur_lo": current_period(d, w).start.isoformat(),
        "prev_lo": previous_period(d, w).start.isoformat(),
        "trend_lo": trend.start.isoformat(), "trend_hi": trend.end.isoformat(),
        "churn_lo": churn.start.isoformat(), "churn_hi": churn.end.isoformat(),
        "hist_hi": hist.end.isoformat(),
        "customer_id": int(customer_id), "target_pct": float(target_pct),
    }
    body = REFERENCE_QUERIES[name]
    head = PRELUDE if body.lstrip().startswith(",") else PRELUDE + "\n"
    sql = head + body
    for key, value in values.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql
