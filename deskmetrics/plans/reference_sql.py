"""Reference SQL (DuckDB dialect) stating what each query returns.

Each statement reads the landed tables registered as views under their own
names (``ticket_export``, ``telemetry_report`` …) and is used by the tests
to check the Spark jobs.  The per-row ticket derivations are written once,
in ``TICKET_ROWS``, and shared by every ticket report.
"""

from __future__ import annotations

from deskmetrics.plans import tracking_sql as tracking
from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS

# Unicode white space at either end of a text (RE2 syntax).
_WS = r"[\s\x{0B}\x{85}\pZ]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_HMS = "([+-]?[0-9]+):([+-]?[0-9]+):([+-]?[0-9]+)"
_ISO = ("([0-9]{4}-[0-9]{2}-[0-9]{2})"
        "(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?")
_DMY = "([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})"


def _parse_ts(x: str) -> str:
    zone = f"regexp_extract({x}, '{_ISO}', 4)"
    offset = (f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE "
              f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 3600 + CAST(substr({zone}, 5, 2) AS INTEGER) * 60)"
              f" * (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) END)")
    iso_local = (f"TRY_CAST(regexp_extract({x}, '{_ISO}', 1) || ' ' || "
                 f"coalesce(nullif(regexp_extract({x}, '{_ISO}', 2), ''), '00:00:00') || "
                 f"regexp_extract({x}, '{_ISO}', 3) AS TIMESTAMP)")
    dmy = (f"TRY_CAST(regexp_extract({x}, '{_DMY}', 3) || '-' || regexp_extract({x}, '{_DMY}', 2) || '-' || "
           f"regexp_extract({x}, '{_DMY}', 1) || ' ' || regexp_extract({x}, '{_DMY}', 4) || ':' || "
           f"regexp_extract({x}, '{_DMY}', 5) || ':00' AS TIMESTAMP)")
    return (f"(CASE WHEN regexp_full_match({x}, '{_ISO}') THEN {iso_local} - to_seconds({offset}) "
            f"WHEN regexp_full_match({x}, '{_DMY}') THEN {dmy} END)")


def _hms_hours(x: str) -> str:
    part = lambda i: f"CAST(regexp_extract({x}, '{_HMS}', {i}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, '{_HMS}') THEN {part(1)} + {part(2)} / 60.0 + {part(3)} / 3600.0 END)"


# Ticket rows with contact parts, close hours, parsed dates and flags.
TICKET_ROWS = f"""
WITH s0 AS (
  SELECT *, {_strip('contact')} AS _sc, {_strip('close_hms')} AS _hms,
         {_strip('closed_at')} AS _cl, {_strip('created_at')} AS _cr,
         lower({_strip("nullif(regexp_extract(contact, '\\(([^)]+@[^)]+)\\)', 1), '')")}) AS email
  FROM ticket_export),
t AS (
  SELECT *,
    {_strip(f"regexp_replace(regexp_replace(contact, '\\([^)]*@[^)]*\\)', '', 'g'), '^{_WS}*\\(E\\){_WS}*', '')")} AS contact_name,
    CASE WHEN starts_with(_sc, '(E)') THEN 'Especialista'
         WHEN contains(email, 'staff.example') THEN 'Interno / Staff'
         ELSE 'Cliente externo' END AS segment,
    {_hms_hours('_hms')} AS close_hours,
    {_parse_ts('_cr')} AS created_ts,
    {_parse_ts('_cl')} AS closed_ts,
    coalesce(lower({_strip('resolution')}) = 'sin respuesta', false) AS unanswered_resolution,
    coalesce(contains(lower(category), 'sin respuesta'), false) AS unanswered_category,
    coalesce(contains(lower(status), 'escalar a it'), false) AS escalated_it,
    coalesce(contains(lower(status), 'escalar a it'), false)
      OR coalesce(contains(lower(status), 'cerrado por it'), false) AS it_involved
  FROM s0),
tk AS (
  SELECT *, unanswered_resolution OR unanswered_category AS unanswered,
         closed_ts IS NOT NULL AS is_closed, close_hours / 24.0 AS close_days
  FROM t)
"""


def _pct(n: str, d: str) -> str:
    return f"(CASE WHEN coalesce({d}, 0) = 0 THEN 0.0 ELSE 100.0 * {n} / {d} END)"


CONTACT_PARTS = TICKET_ROWS + "SELECT ticket_id, export_file, contact, contact_name, email, segment FROM tk"
TICKET_CLOSE_HOURS = TICKET_ROWS + "SELECT ticket_id, export_file, close_hms, close_hours, close_days FROM tk"
PARSE_TICKET_DATES = TICKET_ROWS + "SELECT ticket_id, export_file, created_at, closed_at, created_ts, closed_ts FROM tk"
TICKET_FLAGS = TICKET_ROWS + """SELECT ticket_id, export_file, unanswered_resolution, unanswered_category,
  unanswered, escalated_it, it_involved, is_closed FROM tk"""
SLA_CLASS = """SELECT ticket_id, export_file, sla_first,
  CASE WHEN contains(lower(sla_first), 'a tiempo') THEN 'A tiempo'
       WHEN contains(lower(sla_first), 'vencido') THEN 'Vencido' ELSE 'Sin dato' END AS sla_class
FROM ticket_export"""
UNANSWERED_CRITERION = TICKET_ROWS + "SELECT ticket_id, export_file, 'either' AS criterion, unanswered FROM tk"
_EXPORT_COLS = ("ticket_id, export_file, exported_at, subject, contact, description, priority, status, "
                "closed_at, sla_close, close_hms, responded, resolution, category, sla_first, close_range, "
                "contact_ids, created_at, owner, pipeline, source")
FILTER_VIEW = TICKET_ROWS + f"""SELECT {_EXPORT_COLS} FROM tk
WHERE segment IN ('Especialista', 'Interno / Staff', 'Cliente externo')
  AND coalesce(priority, 'Sin dato') IN ('Media', 'Alta', 'Baja', 'Urgente', 'Sin dato')
  AND coalesce(status, 'Sin dato') IN ('Cerrado', 'Cerrado por IT', 'Escalar a IT', 'Nuevo', 'Sin dato')"""
CONTACT_DRILLDOWN = TICKET_ROWS + """SELECT ticket_id, category, resolution, priority, status, closed_ts,
  unanswered, round_even(close_hours / 24.0, 1) AS close_days
FROM tk WHERE contact_name = 'Mesa Operativa Turnos'"""
EXPLORER_SEARCH = f"""SELECT {_EXPORT_COLS} FROM ticket_export
WHERE coalesce(regexp_matches(lower(subject), 'audio|conexión'), false)
   OR coalesce(regexp_matches(lower(category), 'audio|conexión'), false)
   OR coalesce(regexp_matches(lower(description), 'audio|conexión'), false)"""
EXPLORER_COLUMNS = TICKET_ROWS + """SELECT ticket_id, subject, segment, category, resolution, priority, status,
  closed_ts, round_even(close_hours / 24.0, 1) AS close_days, sla_first, sla_close, unanswered FROM tk"""
SPECIALIST_TICKETS = TICKET_ROWS + f"SELECT {_EXPORT_COLS}, contact_name, email FROM tk WHERE segment = 'Especialista'"
EXPLODE_CATEGORIES = f"""WITH p AS (SELECT ticket_id, export_file, string_split(category, ';') AS parts
  FROM ticket_export WHERE category IS NOT NULL)
SELECT ticket_id, export_file, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position,
  {_strip('unnest(parts)')} AS token FROM p"""

_HEADLINE_BODY = """
rc AS (SELECT {by}count(*) FILTER (WHERE n > 1) AS repeat_contacts FROM (
  SELECT {by}contact, count(*) AS n FROM tk WHERE contact IS NOT NULL GROUP BY {by}contact) GROUP BY {gb}),
base AS (SELECT {by}count(*) AS total, count(*) FILTER (WHERE unanswered) AS unanswered,
  count(*) FILTER (WHERE is_closed) AS closed, count(*) FILTER (WHERE escalated_it) AS escalated,
  avg(close_hours) FILTER (WHERE close_hours > 0) AS mean_close_hours,
  quantile_cont(close_hours, 0.5) FILTER (WHERE close_hours > 0) AS median_close_hours,
  quantile_cont(close_hours, 0.9) FILTER (WHERE close_hours > 0) AS p90_close_hours
  FROM tk GROUP BY {gb})
"""
HEADLINE_KPIS = TICKET_ROWS + "," + _HEADLINE_BODY.format(by="", gb="ALL") + f"""
SELECT CAST(total AS BIGINT) AS total, CAST(unanswered AS BIGINT) AS unanswered,
  {_pct('unanswered', 'total')} AS unanswered_pct, CAST(closed AS BIGINT) AS closed,
  CAST(total - closed AS BIGINT) AS open, CAST(escalated AS BIGINT) AS escalated,
  mean_close_hours, median_close_hours, p90_close_hours,
  CAST(coalesce((SELECT repeat_contacts FROM rc), 0) AS BIGINT) AS repeat_contacts FROM base"""
KPIS_BY_EXPORT_MONTH = TICKET_ROWS + "," + _HEADLINE_BODY.format(by="export_file, ", gb="export_file") + f"""
SELECT b.export_file, (SELECT max(exported_at) FROM ticket_export e WHERE e.export_file = b.export_file) AS exported_at,
  CAST(total AS BIGINT) AS total, CAST(unanswered AS BIGINT) AS unanswered,
  {_pct('unanswered', 'total')} AS unanswered_pct, CAST(closed AS BIGINT) AS closed,
  CAST(total - closed AS BIGINT) AS open, CAST(escalated AS BIGINT) AS escalated,
  mean_close_hours, median_close_hours, p90_close_hours,
  CAST(coalesce(rc.repeat_contacts, 0) AS BIGINT) AS repeat_contacts
FROM base b LEFT JOIN rc USING (export_file)"""
CLOSE_TIME_STATS = TICKET_ROWS + """SELECT CAST(count(*) FILTER (WHERE close_hours > 0) AS BIGINT) AS n_valid,
  avg(close_hours) FILTER (WHERE close_hours > 0) AS mean_hours,
  quantile_cont(close_hours, 0.5) FILTER (WHERE close_hours > 0) AS median_hours,
  quantile_cont(close_hours, 0.9) FILTER (WHERE close_hours > 0) AS p90_hours FROM tk"""
REPEAT_CONTACT_COUNT = """SELECT CAST(count(*) AS BIGINT) AS distinct_contacts,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeat_contacts
FROM (SELECT contact, count(*) AS n FROM ticket_export WHERE contact IS NOT NULL GROUP BY contact)"""
IT_HANDOFF = TICKET_ROWS + """SELECT CAST(count(*) FILTER (WHERE escalated_it) AS BIGINT) AS escalated,
  CAST(count(*) FILTER (WHERE it_involved) - count(*) FILTER (WHERE escalated_it) AS BIGINT) AS closed_by_it FROM tk"""
SLA_CLOSE_STRICT = f"""SELECT CAST(on_time AS BIGINT) AS on_time, CAST(with_data AS BIGINT) AS with_data,
  {_pct('on_time', 'with_data')} AS on_time_pct FROM (
  SELECT count(*) FILTER (WHERE lower(sla_close) = 'ans completado a tiempo') AS on_time,
         count(sla_close) AS with_data FROM ticket_export)"""
EFFECTIVE_RESOLUTION = f"""SELECT CAST(total AS BIGINT) AS total, CAST(resolved AS BIGINT) AS resolved,
  {_pct('resolved', 'total')} AS resolved_pct, {_pct('resolved', 'total')} >= 40 AS healthy FROM (
  SELECT count(*) AS total, count(*) FILTER (WHERE lower(resolution) = 'resuelto exitoso') AS resolved
  FROM ticket_export)"""
PRIORITY_QUALITY = f"""SELECT CAST(total AS BIGINT) AS total, {_pct('nulls', 'total')} AS null_pct,
  {_pct('nulls', 'total')} > 10 AS null_warning, {_pct('medium', 'total')} AS medium_pct FROM (
  SELECT count(*) AS total, count(*) FILTER (WHERE priority IS NULL) AS nulls,
         count(*) FILTER (WHERE lower(priority) = 'media') AS medium FROM ticket_export)"""
REPEAT_TICKET_SHARE = f"""WITH c AS (SELECT contact, count(*) AS n FROM ticket_export WHERE contact IS NOT NULL GROUP BY contact),
x AS (SELECT (SELECT count(*) FROM ticket_export) AS total, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rep FROM c)
SELECT CAST(total AS BIGINT) AS total, CAST(rep AS BIGINT) AS repeat_tickets, {_pct('rep', 'total')} AS repeat_pct FROM x"""
UNANSWERED_BY_SEGMENT = TICKET_ROWS + f""", x AS (SELECT count(*) AS total, count(*) FILTER (WHERE unanswered) AS u,
  count(*) FILTER (WHERE unanswered AND segment = 'Especialista') AS sp,
  count(*) FILTER (WHERE unanswered AND segment = 'Interno / Staff') AS st,
  count(*) FILTER (WHERE unanswered AND segment = 'Cliente externo') AS ex FROM tk)
SELECT CAST(total AS BIGINT) AS total, CAST(u AS BIGINT) AS unanswered, {_pct('u', 'total')} AS unanswered_pct,
  CAST(sp AS BIGINT) AS specialist, {_pct('sp', 'u')} AS specialist_pct, CAST(st AS BIGINT) AS staff,
  {_pct('st', 'u')} AS staff_pct, CAST(ex AS BIGINT) AS external, {_pct('ex', 'u')} AS external_pct FROM x"""
DISTRIBUTION = f"""WITH v AS (SELECT coalesce({_strip('resolution')}, 'Sin dato') AS value FROM ticket_export),
c AS (SELECT value, count(*) AS tickets FROM v GROUP BY value)
SELECT 'resolution' AS "column", value, CAST(tickets AS BIGINT) AS tickets,
  round_even(100.0 * tickets / (SELECT count(*) FROM ticket_export), 1) AS pct,
  CAST(row_number() OVER (ORDER BY tickets DESC, value ASC) AS INTEGER) AS rank FROM c"""
_TOKENS = f"""WITH p AS (SELECT string_split(category, ';') AS parts FROM ticket_export WHERE category IS NOT NULL),
tok AS (SELECT {_strip('unnest(parts)')} AS token FROM p),
c AS (SELECT token, count(*) AS tokens FROM tok GROUP BY token),
r AS (SELECT token, CAST(tokens AS BIGINT) AS tokens,
  round_even(100.0 * tokens / (SELECT sum(tokens) FROM c), 1) AS pct,
  CAST(row_number() OVER (ORDER BY tokens DESC, token ASC) AS INTEGER) AS rank FROM c)
"""
CATEGORY_DISTRIBUTION = _TOKENS + "SELECT * FROM r"
TOP_CATEGORIES = _TOKENS + "SELECT * FROM r WHERE rank <= 8"
_LEAKS = TICKET_ROWS + f""", p AS (SELECT CASE WHEN category IS NULL THEN ['Sin dato'] ELSE string_split(category, ';') END AS parts,
  category IS NULL AS missing, unanswered FROM tk),
e AS (SELECT CASE WHEN missing THEN 'Sin dato' ELSE {_strip('unnest(parts)')} END AS token, unanswered FROM p),
c AS (SELECT token, count(*) AS tickets, count(*) FILTER (WHERE unanswered) AS unanswered FROM e GROUP BY token),
l AS (SELECT token, CAST(tickets AS BIGINT) AS tickets, CAST(unanswered AS BIGINT) AS unanswered,
  round_even(100.0 * unanswered / tickets, 0) AS leak_pct FROM c WHERE tickets >= 5),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY leak_pct DESC, token ASC) AS INTEGER) AS rank FROM l)
"""
CATEGORY_LEAK_RATE = _LEAKS + "SELECT * FROM r"
TOP_LEAK_CATEGORIES = _LEAKS + "SELECT * FROM r WHERE rank <= 8"
_GROUP_ORDER = "tickets DESC, contact_name ASC NULLS LAST, email ASC NULLS LAST, segment ASC NULLS LAST"
_RANKING = TICKET_ROWS + f""", g AS (SELECT contact_name, email, segment, count(*) AS tickets FROM tk {{where}}
  GROUP BY contact_name, email, segment),
r AS (SELECT CAST(row_number() OVER (ORDER BY {_GROUP_ORDER}) AS BIGINT) AS rank, contact_name, email, segment,
  CAST(tickets AS BIGINT) AS tickets FROM g)
"""
RECURRENCE_RANKING = _RANKING.replace("{where}", "WHERE unanswered") + "SELECT * FROM r"
TOP_UNANSWERED_CONTACTS = _RANKING.replace("{where}", "WHERE unanswered") + "SELECT * FROM r WHERE rank <= 12"
REPEAT_CONTACTS = _RANKING.replace("{where}", "") + "SELECT * FROM r WHERE tickets > 1"
RECURRENCE_SUMMARY = _RANKING.replace("{where}", "") + """SELECT
  CAST((SELECT count(DISTINCT contact) FROM ticket_export) AS BIGINT) AS distinct_contacts,
  CAST((SELECT count(*) FROM r WHERE tickets > 1) AS BIGINT) AS repeat_groups,
  (SELECT contact_name FROM r WHERE rank = 1) AS top_name,
  (SELECT segment FROM r WHERE rank = 1) AS top_segment,
  CAST(coalesce((SELECT tickets FROM r WHERE rank = 1), 0) AS BIGINT) AS top_tickets"""
PARETO_TOP_CONTACTS = f"""WITH c AS (SELECT contact, count(*) AS n FROM ticket_export WHERE contact IS NOT NULL GROUP BY contact),
x AS (SELECT (SELECT count(*) FROM ticket_export) AS total,
  coalesce((SELECT sum(n) FROM (SELECT n FROM c ORDER BY n DESC LIMIT 10)), 0) AS top)
SELECT CAST(total AS BIGINT) AS total, CAST(top AS BIGINT) AS top10_tickets, {_pct('top', 'total')} AS top10_pct FROM x"""
_SLA_ONE = """SELECT '{name}' AS sla, count(*) FILTER (WHERE contains(lower({c}), 'a tiempo')) AS on_time,
  count(*) FILTER (WHERE contains(lower({c}), 'vencido')) AS overdue,
  count(*) FILTER (WHERE contains(lower({c}), 'tarde')) AS late, count({c}) AS with_data FROM ticket_export"""
SLA_COMPLIANCE = f"""WITH x AS ({_SLA_ONE.format(name='first', c='sla_first')} UNION ALL {_SLA_ONE.format(name='close', c='sla_close')})
SELECT sla, CAST(on_time AS BIGINT) AS on_time, CAST(overdue AS BIGINT) AS overdue, CAST(late AS BIGINT) AS late,
  CAST(with_data AS BIGINT) AS with_data, {_pct('on_time', 'with_data')} AS on_time_pct,
  CAST(CASE WHEN sla = 'close' THEN overdue + late ELSE overdue END AS BIGINT) AS breaches FROM x"""
SPECIALIST_KPIS = TICKET_ROWS + f""", s AS (SELECT * FROM tk WHERE segment = 'Especialista'),
x AS (SELECT count(*) AS tickets, count(*) FILTER (WHERE contains(lower(sla_first), 'a tiempo')) AS on_time,
  count(sla_first) AS with_data,
  quantile_cont(close_days, 0.5) FILTER (WHERE close_hours > 0) AS med,
  quantile_cont(close_days, 0.9) FILTER (WHERE close_hours > 0) AS p90 FROM s)
SELECT CAST(tickets AS BIGINT) AS tickets, CAST(on_time AS BIGINT) AS first_on_time,
  CAST(with_data AS BIGINT) AS first_with_data, {_pct('on_time', 'with_data')} AS first_on_time_pct,
  med AS median_close_days, p90 AS p90_close_days, false AS has_first_response,
  CAST(NULL AS DOUBLE) AS median_first_response_hours FROM x"""
SEGMENT_CLOSE_TIMES = TICKET_ROWS + """, q AS (SELECT segment, quantile_cont(close_days, 0.5) AS med,
  quantile_cont(close_days, 0.9) AS p90 FROM tk
  WHERE segment IN ('Especialista', 'Cliente externo') AND close_hours > 0 GROUP BY segment)
SELECT segment, 'median' AS metric, med AS days FROM q UNION ALL SELECT segment, 'p90' AS metric, p90 AS days FROM q"""
SEGMENT_SLA_CROSSTAB = TICKET_ROWS + """SELECT segment,
  CASE WHEN contains(lower(sla_first), 'a tiempo') THEN 'A tiempo'
       WHEN contains(lower(sla_first), 'vencido') THEN 'Vencido' ELSE 'Sin dato' END AS sla_class,
  CAST(count(*) AS BIGINT) AS tickets
FROM tk WHERE segment IN ('Especialista', 'Cliente externo') GROUP BY ALL"""
CLOSE_DAYS_HISTOGRAM = TICKET_ROWS + """, d AS (SELECT close_days AS d FROM tk WHERE close_hours > 0),
b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(CAST(floor((d - lo) / ((hi - lo) / 24.0)) AS INTEGER) + 1, 1), 24) END AS bin,
  lo, (hi - lo) / 24.0 AS w FROM d, b)
SELECT bin, any_value(lo) + (bin - 1) * any_value(w) AS lower, any_value(lo) + bin * any_value(w) AS upper,
  CAST(count(*) AS BIGINT) AS tickets FROM x GROUP BY bin"""
FACET_VALUES = TICKET_ROWS + """SELECT DISTINCT 'segment' AS facet, segment AS value FROM tk
UNION SELECT DISTINCT 'priority', coalesce(priority, 'Sin dato') FROM ticket_export
UNION SELECT DISTINCT 'status', coalesce(status, 'Sin dato') FROM ticket_export
UNION SELECT DISTINCT 'manager', manager FROM telemetry_report WHERE specialist IS NOT NULL AND manager IS NOT NULL"""

# Findings: one figures row, nine rules, then ordering.
_FIGURES = _LEAKS + f""", worst AS (SELECT token, leak_pct, unanswered, tickets FROM l
  WHERE NOT contains(lower(token), 'sin respuesta') ORDER BY leak_pct DESC, token ASC LIMIT 1),
g AS (SELECT contact_name, email, segment, count(*) AS tickets FROM tk WHERE unanswered GROUP BY ALL),
rep AS (SELECT contact_name, tickets FROM g ORDER BY {_GROUP_ORDER} LIMIT 1),
cc AS (SELECT contact, count(*) AS n FROM tk WHERE contact IS NOT NULL GROUP BY contact),
f AS (SELECT count(*) AS total, count(*) FILTER (WHERE unanswered) AS u,
  count(*) FILTER (WHERE unanswered AND segment = 'Especialista') AS su,
  count(*) FILTER (WHERE priority IS NULL) AS np, count(*) FILTER (WHERE lower(priority) = 'media') AS mp,
  count(*) FILTER (WHERE lower(resolution) = 'resuelto exitoso') AS res,
  count(*) FILTER (WHERE NOT is_closed) AS open, count(*) FILTER (WHERE close_hours > 0) AS nv,
  quantile_cont(close_hours, 0.5) FILTER (WHERE close_hours > 0) AS med,
  quantile_cont(close_hours, 0.9) FILTER (WHERE close_hours > 0) AS p90,
  (SELECT coalesce(sum(n), 0) FROM (SELECT n FROM cc ORDER BY n DESC LIMIT 10)) AS top10 FROM tk),
rules AS (
  SELECT 1 AS rule_id, CASE WHEN {_pct('u', 'total')} > 40 THEN 'critico' WHEN {_pct('u', 'total')} > 25 THEN 'alerta' ELSE 'ok' END AS level,
    NULL AS subject, {_pct('u', 'total')} AS value, NULL AS value2, u AS numerator, total AS denominator FROM f WHERE total > 0
  UNION ALL SELECT 2, CASE WHEN w.leak_pct > 70 THEN 'critico' ELSE 'alerta' END, w.token, w.leak_pct, NULL, w.unanswered, w.tickets
    FROM f, worst w WHERE total > 0
  UNION ALL SELECT 3, CASE WHEN r.tickets >= 3 THEN 'alerta' ELSE 'info' END, r.contact_name, r.tickets, NULL, r.tickets, u
    FROM f, rep r WHERE total > 0
  UNION ALL SELECT 4, 'info', NULL, {_pct('su', 'u')}, NULL, su, u FROM f WHERE total > 0 AND u > 0
  UNION ALL SELECT 5, 'alerta', NULL, {_pct('np', 'total')}, {_pct('mp', 'total')}, np, total FROM f
    WHERE total > 0 AND ({_pct('np', 'total')} > 10 OR {_pct('mp', 'total')} > 70)
  UNION ALL SELECT 6, CASE WHEN {_pct('res', 'total')} < 40 THEN 'alerta' ELSE 'ok' END, NULL, {_pct('res', 'total')}, NULL, res, total
    FROM f WHERE total > 0
  UNION ALL SELECT 7, CASE WHEN p90 / 24.0 > 5 THEN 'alerta' ELSE 'ok' END, NULL, p90 / 24.0, med / 24.0, nv, NULL
    FROM f WHERE total > 0 AND nv > 0
  UNION ALL SELECT 8, CASE WHEN open >= 5 THEN 'alerta' ELSE 'info' END, NULL, open, NULL, open, total FROM f WHERE total > 0 AND open > 0
  UNION ALL SELECT 9, 'info', NULL, {_pct('top10', 'total')}, NULL, top10, total FROM f WHERE total > 0
  UNION ALL SELECT 0, 'info', NULL, NULL, NULL, NULL, NULL FROM f WHERE total = 0),
typed AS (SELECT CAST(rule_id AS INTEGER) AS rule_id, level, CAST(subject AS VARCHAR) AS subject,
  CAST(value AS DOUBLE) AS value, CAST(value2 AS DOUBLE) AS value2, CAST(numerator AS BIGINT) AS numerator,
  CAST(denominator AS BIGINT) AS denominator,
  CASE rule_id WHEN 0 THEN 'No tickets in this view' WHEN 1 THEN 'Unanswered tickets'
    WHEN 2 THEN 'Category that leaks the most' WHEN 3 THEN 'Contact with most unanswered tickets'
    WHEN 4 THEN 'Specialists'' share of unanswered tickets' WHEN 5 THEN 'Priority left empty or at its default'
    WHEN 6 THEN 'Successful resolutions' WHEN 7 THEN 'Days to close, 90th percentile'
    WHEN 8 THEN 'Open tickets' ELSE 'Demand from the ten busiest contacts' END AS title FROM rules)
"""


def _finding_sql(rule_id: int) -> str:
    return _FIGURES + f"SELECT * FROM typed WHERE rule_id = {rule_id}"


FINDINGS = _FIGURES + """SELECT CAST(row_number() OVER (ORDER BY
  CASE level WHEN 'critico' THEN 0 WHEN 'alerta' THEN 1 WHEN 'ok' THEN 2 ELSE 3 END, rule_id) AS INTEGER) AS position,
  * FROM typed"""
FINDINGS_SUMMARY = _FIGURES + """SELECT CAST(count(*) FILTER (WHERE level = 'critico') AS BIGINT) AS critical,
  CAST(count(*) FILTER (WHERE level = 'alerta') AS BIGINT) AS alerts, CAST(count(*) AS BIGINT) AS total FROM typed"""

# Telemetry and checks.
_NUM = "(CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END)"
_METRICS = ("conn_loss", "call_errors", "audio_video", "reloads", "network", "js_errors")
LOAD_TELEMETRY = ("SELECT report_month, specialist, kind, manager, "
                  + ", ".join(f"{_NUM.format(c=c)} AS {c}" for c in
                              ("sessions", "incident_sessions", "clean_sessions", "incident_rate"))
                  + ", " + ", ".join(f"coalesce({_NUM.format(c=c)}, 0.0) AS {c}" for c in _METRICS)
                  + " FROM telemetry_report WHERE specialist IS NOT NULL")
_TEL = f"WITH tel AS ({LOAD_TELEMETRY})\n"
TELEMETRY_FILTER = _TEL + "SELECT * FROM tel WHERE sessions >= 20"
_TEL_HEAD = """count(*) FILTER (WHERE kind = 'Especialista') AS specialists,
  CAST(trunc(coalesce(sum(sessions), 0)) AS BIGINT) AS sessions,
  CAST(trunc(coalesce(sum(incident_sessions), 0)) AS BIGINT) AS incident_sessions"""
TELEMETRY_KPIS = _TEL + f"""SELECT CAST(specialists AS BIGINT) AS specialists, sessions, incident_sessions,
  {_pct('incident_sessions', 'sessions')} AS incident_pct FROM (SELECT {_TEL_HEAD} FROM tel)"""
TELEMETRY_MONTHLY_KPIS = _TEL + f"""SELECT report_month, CAST(specialists AS BIGINT) AS specialists, sessions,
  incident_sessions, {_pct('incident_sessions', 'sessions')} AS incident_pct
FROM (SELECT report_month, {_TEL_HEAD} FROM tel GROUP BY report_month)"""
INCIDENTS_BY_TYPE = _TEL + ", m AS (" + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, CAST(trunc(coalesce(sum({m}), 0)) AS BIGINT) AS events, "
    f"CAST(count(*) FILTER (WHERE {m} > 0) AS BIGINT) AS affected FROM tel" for m in _METRICS) + f"""),
p AS (SELECT *, round_even({_pct('events', '(SELECT sum(events) FROM m)')}, 1) AS pct FROM m)
SELECT metric, events, affected, pct,
  CASE WHEN pct >= 30 THEN 'Crítico' WHEN pct >= 10 THEN 'Alto' WHEN pct >= 1 THEN 'Medio' ELSE 'Bajo' END AS tier,
  CAST(row_number() OVER (ORDER BY events DESC, metric ASC) AS INTEGER) AS rank FROM p"""
TOP_INCIDENCE_SPECIALISTS = _TEL + """SELECT CAST(row_number() OVER (ORDER BY incident_rate DESC NULLS LAST, specialist, report_month) AS INTEGER) AS rank,
  report_month, specialist, manager, sessions, incident_rate, round_even(incident_rate * 100, 0) AS rate_pct
FROM tel WHERE sessions >= 20 ORDER BY rank LIMIT 12"""
TOP_METRIC_SPECIALISTS = _TEL + """SELECT CAST(row_number() OVER (ORDER BY network DESC, specialist, report_month) AS INTEGER) AS rank,
  report_month, specialist, manager, sessions, network AS value
FROM tel WHERE sessions >= 20 ORDER BY rank LIMIT 12"""
_DATE = "(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"
LOAD_CHECKS = ("SELECT report_month, specialist, kind, manager, "
               + ", ".join(f"{_NUM.format(c=c)} AS {c}" for c in ("sessions", "incident_sessions", "incident_rate"))
               + f", {_DATE.format(c='checked_on')} AS checked_on, check_state, initial_result, action, "
               + f"{_DATE.format(c='followed_up_on')} AS followed_up_on, followup_result "
               + "FROM check_log WHERE specialist IS NOT NULL")
_CHECK_AGGS = f"""count(*) AS rows, count(*) FILTER (WHERE contains(check_state, 'Realizada')) AS done,
  count(*) FILTER (WHERE lower({_strip('initial_result')}) = 'malo') AS bad,
  count(*) FILTER (WHERE lower({_strip('initial_result')}) = 'malo'
                   AND starts_with(lower({_strip('followup_result')}), 'bueno')) AS improved"""
CHECK_EFFECTIVENESS = f"""SELECT CAST(rows AS BIGINT) AS rows, CAST(done AS BIGINT) AS done, CAST(bad AS BIGINT) AS bad,
  CAST(improved AS BIGINT) AS improved, {_pct('improved', 'bad')} AS improved_pct
FROM (SELECT {_CHECK_AGGS} FROM check_log WHERE specialist IS NOT NULL)"""
CHECK_EFFECTIVENESS_BY_MONTH = f"""SELECT report_month, CAST(rows AS BIGINT) AS rows, CAST(done AS BIGINT) AS done,
  CAST(bad AS BIGINT) AS bad, CAST(improved AS BIGINT) AS improved, {_pct('improved', 'bad')} AS improved_pct
FROM (SELECT report_month, {_CHECK_AGGS} FROM check_log WHERE specialist IS NOT NULL GROUP BY report_month)"""

# CRM.
CRM_STAGE_DIM = """SELECT pipeline_id, s.id AS stage_id, s.label AS label, s.display_order AS display_order
FROM (SELECT pipeline_id, unnest(stages) AS s FROM crm_stages) WHERE s.id IS NOT NULL"""
_OWNER_NAME = _strip("concat_ws(' ', first_name, last_name)")
CRM_OWNER_DIM = f"""SELECT id AS owner_id, max(CASE WHEN {_OWNER_NAME} <> '' THEN {_OWNER_NAME}
  WHEN email IS NOT NULL THEN email ELSE id END) AS label FROM crm_owners GROUP BY id"""
CRM_FIRST_CONTACT = """WITH r AS (SELECT batch_no, generate_subscripts(results, 1) AS pos, unnest(results) AS x FROM crm_assoc_batches),
k AS (SELECT x['from'].id AS ticket_id, x['to'][1].toObjectId AS contact_id, batch_no, pos FROM r WHERE len(x['to']) > 0)
SELECT ticket_id, arg_max(contact_id, (batch_no, pos)) AS contact_id FROM k GROUP BY ticket_id"""
_CONTACT_NAME = _strip("coalesce(properties.firstname, '') || ' ' || coalesce(properties.lastname, '')")
_CONTACT_LABEL = (f"(CASE WHEN {_CONTACT_NAME} = '' THEN 'Sin nombre' ELSE {_CONTACT_NAME} END || "
                  "CASE WHEN coalesce(properties.email, '') <> '' THEN ' (' || properties.email || ')' ELSE '' END)")
CRM_CONTACT_DIM = f"SELECT id AS contact_id, max({_CONTACT_LABEL}) AS label FROM crm_contacts GROUP BY id"


# Landing and exports.
_CONTROL = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"
_TEXT_COLS = [c.strip() for c in _EXPORT_COLS.split(",") if c.strip() not in ("ticket_id", "exported_at")]
EXPORT_SANITIZE = "SELECT " + ", ".join(
    c if c in ("ticket_id", "exported_at") else f"regexp_replace(substring({c}, 1, 32000), '{_CONTROL}', '', 'g') AS {c}"
    for c in (x.strip() for x in _EXPORT_COLS.split(","))) + " FROM ticket_export"
CSV_EXPORT = "SELECT " + ", ".join(
    "CAST(ticket_id AS VARCHAR) AS ticket_id" if c == "ticket_id" else
    ("CASE WHEN epoch_us(exported_at) % 1000000 = 0 THEN strftime(exported_at, '%Y-%m-%d %H:%M:%S') "
     "ELSE strftime(exported_at, '%Y-%m-%d %H:%M:%S.%f') END AS exported_at") if c == "exported_at" else
    f"nullif({c}, '') AS {c}"
    for c in (x.strip() for x in _EXPORT_COLS.split(","))) + " FROM ticket_export"
UPSERT_TICKET_SNAPSHOTS = f"""SELECT {_EXPORT_COLS} FROM ticket_export
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, export_file DESC) = 1"""

# The export-shaped CRM ticket table of board 5550101.
_MODIFIED = _parse_ts(_strip("pr.hs_lastmodifieddate"))
_CRM_SYNC_BODY = f"""o AS (SELECT page_no, unnest(results) AS r FROM crm_ticket_pages),
ct AS (SELECT r.id AS ticket_id, r.properties AS pr, page_no FROM o WHERE r.properties.hs_pipeline = '5550101'),
cm AS (SELECT *, {_MODIFIED} AS m FROM ct),
latest AS (SELECT * FROM cm QUALIFY row_number() OVER (
  PARTITION BY ticket_id ORDER BY (m IS NOT NULL) DESC, m DESC, page_no DESC) = 1),
stg AS (SELECT s.id AS stage_id, max(s.label) AS label FROM (SELECT pipeline_id, unnest(stages) AS s FROM crm_stages)
  WHERE pipeline_id = '5550101' AND s.id IS NOT NULL GROUP BY s.id),
own AS ({CRM_OWNER_DIM}),
fc AS ({CRM_FIRST_CONTACT}),
cdim AS ({CRM_CONTACT_DIM}),
clab AS (SELECT fc.ticket_id, cdim.label FROM fc JOIN cdim ON CAST(fc.contact_id AS VARCHAR) = cdim.contact_id),
sync AS (SELECT latest.ticket_id, pr.subject AS subject, coalesce(clab.label, '') AS contact, pr.content AS description,
  pr.hs_ticket_priority AS priority, coalesce(stg.label, pr.hs_pipeline_stage) AS status, pr.closed_date AS closed_at,
  pr.createdate AS created_at, pr.hs_resolution AS resolution, pr.hs_ticket_category AS category,
  coalesce(own.label, '') AS owner, pr.source_type AS source,
  {_NUM.format(c="pr.hs_time_to_close")} AS close_ms, {_NUM.format(c="pr.hs_time_to_first_response")} AS first_response_ms
  FROM latest LEFT JOIN stg ON pr.hs_pipeline_stage = stg.stage_id
  LEFT JOIN own ON pr.hubspot_owner_id = own.owner_id LEFT JOIN clab ON latest.ticket_id = clab.ticket_id)"""
CRM_TICKET_SYNC = "WITH " + _CRM_SYNC_BODY + "\nSELECT * FROM sync"
CRM_HEADLINE_KPIS = "WITH " + _CRM_SYNC_BODY + f""",
ck AS (SELECT *, close_ms / 3600000.0 AS close_hours,
  coalesce(lower({_strip('resolution')}) = 'sin respuesta', false) OR coalesce(contains(lower(category), 'sin respuesta'), false) AS unanswered,
  coalesce(contains(lower(status), 'escalar a it'), false) AS escalated_it,
  {_parse_ts(_strip('closed_at'))} IS NOT NULL AS is_closed FROM sync),
rc AS (SELECT count(*) FILTER (WHERE n > 1) AS repeat_contacts FROM (
  SELECT contact, count(*) AS n FROM ck WHERE contact IS NOT NULL GROUP BY contact)),
base AS (SELECT count(*) AS total, count(*) FILTER (WHERE unanswered) AS unanswered,
  count(*) FILTER (WHERE is_closed) AS closed, count(*) FILTER (WHERE escalated_it) AS escalated,
  avg(close_hours) FILTER (WHERE close_hours > 0) AS mean_close_hours,
  quantile_cont(close_hours, 0.5) FILTER (WHERE close_hours > 0) AS median_close_hours,
  quantile_cont(close_hours, 0.9) FILTER (WHERE close_hours > 0) AS p90_close_hours FROM ck)
SELECT CAST(total AS BIGINT) AS total, CAST(unanswered AS BIGINT) AS unanswered,
  {_pct('unanswered', 'total')} AS unanswered_pct, CAST(closed AS BIGINT) AS closed,
  CAST(total - closed AS BIGINT) AS open, CAST(escalated AS BIGINT) AS escalated,
  mean_close_hours, median_close_hours, p90_close_hours,
  CAST(coalesce((SELECT repeat_contacts FROM rc), 0) AS BIGINT) AS repeat_contacts FROM base"""


# Tickets of board 5550101 in the exports and in the CRM, with the fields that differ.
_PLAIN = lambda x: f"lower(nfc_normalize({_strip(f'coalesce({x}, {chr(39) * 2})')}))"
_TOKEN_SET = lambda x: f"list_sort(list_distinct(list_filter(list_transform(string_split(coalesce({x}, ''), ';'), lambda t: {_PLAIN('t')}), lambda t: t <> '')))"
_MOMENT = lambda x: _parse_ts(_strip(x))
_FAR = lambda c: (f"({_MOMENT(f'e.{c}')} IS NULL) <> ({_MOMENT(f'k.{c}')} IS NULL) OR "
                  f"coalesce(abs(epoch_us({_MOMENT(f'e.{c}')}) - epoch_us({_MOMENT(f'k.{c}')})) >= 60000000, false)")
_DIFFERENT = {c: f"{_PLAIN(f'e.{c}')} <> {_PLAIN(f'k.{c}')}" for c in ("contact", "status")} | {
    "created_at": _FAR("created_at"), "closed_at": _FAR("closed_at"),
    "resolution": f"{_PLAIN('e.resolution')} <> {_PLAIN('k.resolution')}",
    "category": f"{_TOKEN_SET('e.category')} <> {_TOKEN_SET('k.category')}"}
SOURCE_RECONCILIATION = "WITH " + _CRM_SYNC_BODY + f""",
snap AS ({UPSERT_TICKET_SNAPSHOTS}),
e AS (SELECT CAST(ticket_id AS VARCHAR) AS id, * FROM snap
  WHERE {_strip('pipeline')} IN (SELECT label FROM crm_stages WHERE pipeline_id = '5550101')),
k AS (SELECT ticket_id AS id, * FROM sync WHERE ticket_id IS NOT NULL)
SELECT coalesce(e.id, k.id) AS ticket_id, CASE WHEN k.id IS NULL THEN 'export' WHEN e.id IS NULL THEN 'crm' ELSE 'both' END AS found_in,
  CASE WHEN k.id IS NULL OR e.id IS NULL THEN [] ELSE list_filter([
  {", ".join(f"CASE WHEN {sql} THEN '{c}' END" for c, sql in _DIFFERENT.items())}], lambda x: x IS NOT NULL) END AS differing
FROM e FULL JOIN k ON e.id = k.id"""

# CRM tickets that waited more than a day for their first response.
RESPONSE_ALERTS = f"""WITH o AS (SELECT unnest(results) AS r FROM crm_ticket_pages),
v AS (SELECT r.id AS ticket_id, r.properties.hs_pipeline AS pipeline_id, r.properties.hubspot_owner_id AS owner_id,
  {_MOMENT('r.properties.hs_lastmodifieddate')} AS m, {_MOMENT('r.properties.createdate')} AS created_ts,
  {_MOMENT('r.properties.closed_date')} AS closed, {_NUM.format(c='r.properties.hs_time_to_first_response')} / 3600000.0 AS response FROM o),
latest AS (SELECT * FROM v WHERE ticket_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY m DESC NULLS LAST,
  created_ts DESC NULLS LAST, response DESC NULLS LAST, closed DESC NULLS LAST, pipeline_id DESC NULLS LAST, owner_id DESC NULLS LAST) = 1),
w AS (SELECT *, coalesce(response, (epoch_us(coalesce(closed, (SELECT max(fetched_at) FROM crm_ticket_pages))) - epoch_us(created_ts)) / 3600000000.0) AS waited_hours FROM latest)
SELECT ticket_id, pipeline_id, owner_id, created_ts, waited_hours,
  CASE WHEN response IS NOT NULL THEN 'response' WHEN closed IS NOT NULL THEN 'close' END AS ended_by
FROM w WHERE created_ts IS NOT NULL AND waited_hours > 24"""


# Team workload.
OWNER_WORKLOAD = TICKET_ROWS + f""", o AS (SELECT *, CASE WHEN coalesce(trim(owner), '') = '' THEN 'Sin dato' ELSE owner END AS owner_label FROM tk),
g AS (SELECT owner_label, count(*) AS tickets, count(*) FILTER (WHERE unanswered) AS u,
  count(*) FILTER (WHERE NOT is_closed) AS open,
  quantile_cont(close_days, 0.5) FILTER (WHERE close_hours > 0) AS med,
  quantile_cont(close_days, 0.9) FILTER (WHERE close_hours > 0) AS p90 FROM o GROUP BY owner_label)
SELECT owner_label AS owner, CAST(tickets AS BIGINT) AS tickets, CAST(u AS BIGINT) AS unanswered,
  {_pct('u', 'tickets')} AS unanswered_pct, CAST(open AS BIGINT) AS open,
  med AS median_close_days, p90 AS p90_close_days FROM g"""
OPEN_BACKLOG_AGE = TICKET_ROWS + """, a AS (SELECT export_file, exported_at, created_ts,
  (epoch_us(exported_at) - epoch_us(created_ts)) / 86400000000.0 AS age FROM tk WHERE NOT is_closed),
b AS (SELECT export_file, exported_at, CASE WHEN created_ts IS NULL THEN 'Sin dato' WHEN age < 1 THEN '0-1 d'
  WHEN age < 3 THEN '1-3 d' WHEN age < 7 THEN '3-7 d' WHEN age < 14 THEN '7-14 d' WHEN age < 30 THEN '14-30 d'
  ELSE '30+ d' END AS age_bucket FROM a)
SELECT export_file, max(exported_at) AS exported_at, age_bucket, CAST(count(*) AS BIGINT) AS open_tickets
FROM b GROUP BY export_file, age_bucket"""

FIRST_RESPONSE_STATS = "WITH " + _CRM_SYNC_BODY + f""",
fr AS (SELECT coalesce(strftime({_parse_ts(_strip('created_at'))}, '%Y-%m'), 'Sin dato') AS created_month,
  first_response_ms / 3600000.0 AS h FROM sync)
SELECT created_month, CAST(count(*) AS BIGINT) AS tickets, CAST(count(h) AS BIGINT) AS with_first_response,
  avg(h) AS mean_first_response_hours, quantile_cont(h, 0.5) AS median_first_response_hours,
  quantile_cont(h, 0.9) AS p90_first_response_hours FROM fr GROUP BY created_month"""

_SLA_MONTH = """SELECT export_file, '{name}' AS sla, count(*) FILTER (WHERE contains(lower({c}), 'a tiempo')) AS on_time,
  count(*) FILTER (WHERE contains(lower({c}), 'vencido')) AS overdue,
  count(*) FILTER (WHERE contains(lower({c}), 'tarde')) AS late, count({c}) AS with_data FROM ticket_export GROUP BY export_file"""
SLA_COMPLIANCE_BY_MONTH = f"""WITH x AS ({_SLA_MONTH.format(name='first', c='sla_first')} UNION ALL {_SLA_MONTH.format(name='close', c='sla_close')})
SELECT export_file, sla, CAST(on_time AS BIGINT) AS on_time, CAST(overdue AS BIGINT) AS overdue, CAST(late AS BIGINT) AS late,
  CAST(with_data AS BIGINT) AS with_data, {_pct('on_time', 'with_data')} AS on_time_pct,
  CAST(CASE WHEN sla = 'close' THEN overdue + late ELSE overdue END AS BIGINT) AS breaches FROM x"""

CATEGORY_LEAK_BY_MONTH = TICKET_ROWS + f""", p AS (SELECT export_file, CASE WHEN category IS NULL THEN ['Sin dato']
  ELSE string_split(category, ';') END AS parts, category IS NULL AS missing, unanswered FROM tk),
e AS (SELECT export_file, CASE WHEN missing THEN 'Sin dato' ELSE {_strip('unnest(parts)')} END AS token, unanswered FROM p),
c AS (SELECT export_file, token, count(*) AS tickets, count(*) FILTER (WHERE unanswered) AS unanswered
  FROM e GROUP BY export_file, token)
SELECT export_file, token, CAST(tickets AS BIGINT) AS tickets, CAST(unanswered AS BIGINT) AS unanswered,
  round_even(100.0 * unanswered / tickets, 0) AS leak_pct FROM c WHERE tickets >= 5"""

_SLA_OWNER = """SELECT CASE WHEN coalesce(trim(owner), '') = '' THEN 'Sin dato' ELSE owner END AS owner, '{name}' AS sla,
  count(*) FILTER (WHERE contains(lower({c}), 'a tiempo')) AS on_time,
  count(*) FILTER (WHERE contains(lower({c}), 'vencido')) AS overdue,
  count(*) FILTER (WHERE contains(lower({c}), 'tarde')) AS late, count({c}) AS with_data FROM ticket_export GROUP BY 1"""
OWNER_SLA = f"""WITH x AS ({_SLA_OWNER.format(name='first', c='sla_first')} UNION ALL {_SLA_OWNER.format(name='close', c='sla_close')})
SELECT owner, sla, CAST(on_time AS BIGINT) AS on_time, CAST(overdue AS BIGINT) AS overdue, CAST(late AS BIGINT) AS late,
  CAST(with_data AS BIGINT) AS with_data, {_pct('on_time', 'with_data')} AS on_time_pct,
  CAST(CASE WHEN sla = 'close' THEN overdue + late ELSE overdue END AS BIGINT) AS breaches FROM x"""


def _downloads() -> str:
    texts = lambda *names: dict.fromkeys(names, True)
    numbers = lambda *names: dict.fromkeys(names, False)
    export = numbers("ticket_id") | texts("export_file") | numbers("exported_at") | texts(*TICKET_EXPORT_COLUMNS[3:])
    return tracking.downloads_sql({
        "ranking": (RECURRENCE_RANKING, numbers("rank") | texts("contact_name", "email", "segment") | numbers("tickets")),
        "specialist_tickets": (SPECIALIST_TICKETS, export | texts("contact_name", "email")),
        "explorer": (EXPLORER_COLUMNS, numbers("ticket_id") | texts("subject", "segment", "category", "resolution", "priority", "status")
                     | numbers("closed_ts", "close_days")),
        "telemetry": (TELEMETRY_FILTER, texts("report_month", "specialist", "kind", "manager") | numbers(
            "sessions", "incident_sessions", "clean_sessions", "incident_rate", "conn_loss", "call_errors", "audio_video",
            "reloads", "network", "js_errors")),
    })


def reference_queries() -> dict[str, str]:
    """Query name → reference SQL."""
    out = {
        "contact_parts": CONTACT_PARTS, "ticket_close_hours": TICKET_CLOSE_HOURS,
        "parse_ticket_dates": PARSE_TICKET_DATES, "ticket_flags": TICKET_FLAGS, "sla_class": SLA_CLASS,
        "unanswered_criterion": UNANSWERED_CRITERION, "filter_view": FILTER_VIEW,
        "contact_drilldown": CONTACT_DRILLDOWN, "explorer_search": EXPLORER_SEARCH,
        "explorer_columns": EXPLORER_COLUMNS, "specialist_tickets": SPECIALIST_TICKETS,
        "explode_categories": EXPLODE_CATEGORIES, "headline_kpis": HEADLINE_KPIS,
        "kpis_by_export_month": KPIS_BY_EXPORT_MONTH, "close_time_stats": CLOSE_TIME_STATS,
        "repeat_contact_count": REPEAT_CONTACT_COUNT, "it_handoff": IT_HANDOFF,
        "sla_close_strict": SLA_CLOSE_STRICT, "effective_resolution": EFFECTIVE_RESOLUTION,
        "priority_quality": PRIORITY_QUALITY, "repeat_ticket_share": REPEAT_TICKET_SHARE,
        "unanswered_by_segment": UNANSWERED_BY_SEGMENT, "distribution": DISTRIBUTION,
        "category_distribution": CATEGORY_DISTRIBUTION, "category_leak_rate": CATEGORY_LEAK_RATE,
        "top_categories": TOP_CATEGORIES, "top_leak_categories": TOP_LEAK_CATEGORIES,
        "recurrence_ranking": RECURRENCE_RANKING, "top_unanswered_contacts": TOP_UNANSWERED_CONTACTS,
        "repeat_contacts": REPEAT_CONTACTS, "recurrence_summary": RECURRENCE_SUMMARY,
        "pareto_top_contacts": PARETO_TOP_CONTACTS, "sla_compliance": SLA_COMPLIANCE,
        "specialist_kpis": SPECIALIST_KPIS, "segment_close_times": SEGMENT_CLOSE_TIMES,
        "segment_sla_crosstab": SEGMENT_SLA_CROSSTAB, "close_days_histogram": CLOSE_DAYS_HISTOGRAM,
        "facet_values": FACET_VALUES, "findings": FINDINGS, "findings_summary": FINDINGS_SUMMARY,
        "load_telemetry": LOAD_TELEMETRY, "telemetry_filter": TELEMETRY_FILTER,
        "telemetry_kpis": TELEMETRY_KPIS, "telemetry_monthly_kpis": TELEMETRY_MONTHLY_KPIS,
        "incidents_by_type": INCIDENTS_BY_TYPE, "top_incidence_specialists": TOP_INCIDENCE_SPECIALISTS,
        "top_metric_specialists": TOP_METRIC_SPECIALISTS, "load_checks": LOAD_CHECKS,
        "check_effectiveness": CHECK_EFFECTIVENESS, "check_effectiveness_by_month": CHECK_EFFECTIVENESS_BY_MONTH,
        "crm_stage_dim": CRM_STAGE_DIM, "crm_owner_dim": CRM_OWNER_DIM,
        "crm_first_contact": CRM_FIRST_CONTACT, "crm_contact_dim": CRM_CONTACT_DIM,
        "crm_ticket_sync": CRM_TICKET_SYNC, "crm_headline_kpis": CRM_HEADLINE_KPIS,
        "export_sanitize": EXPORT_SANITIZE, "csv_export": CSV_EXPORT,
        "upsert_ticket_snapshots": UPSERT_TICKET_SNAPSHOTS,
        "owner_workload": OWNER_WORKLOAD, "open_backlog_age": OPEN_BACKLOG_AGE,
        "first_response_stats": FIRST_RESPONSE_STATS, "sla_compliance_by_month": SLA_COMPLIANCE_BY_MONTH,
        "category_leak_by_month": CATEGORY_LEAK_BY_MONTH, "owner_sla": OWNER_SLA,
        "contact_identities": TICKET_ROWS.replace("WITH", "WITH RECURSIVE", 1)
        + tracking.CONTACT_IDENTITIES.format(crm_id=_strip("contact_ids")),
        "ticket_history": tracking.TICKET_HISTORY, "backlog_flow": TICKET_ROWS + tracking.BACKLOG_FLOW,
        "recontact_after_close": TICKET_ROWS + tracking.RECONTACT_AFTER_CLOSE.format(resolution=_strip("resolution")),
        "incident_spikes": TICKET_ROWS + tracking.INCIDENT_SPIKES.format(piece=_strip("piece")),
        "ticket_quality_audit": TICKET_ROWS + tracking.TICKET_QUALITY_AUDIT, "report_downloads": _downloads(),
        "source_reconciliation": SOURCE_RECONCILIATION, "response_alerts": RESPONSE_ALERTS,
    }
    names = ("finding_unanswered", "finding_worst_category", "finding_top_repeater", "finding_specialist_share",
             "finding_priority_unused", "finding_resolution_rate", "finding_p90_close", "finding_backlog",
             "finding_pareto")
    for i, name in enumerate(names, start=1):
        out[name] = _finding_sql(i)
    return out
