"""Reference SQL (DuckDB dialect) of the reports in ``tracking_reports``.

Written for small tables: states are looked up per export and days are listed
one by one, where the Spark jobs work on changes and sums.
"""

from __future__ import annotations

from deskmetrics.sources.tables import TICKET_EXPORT_COLUMNS

_TEXTS = TICKET_EXPORT_COLUMNS[3:]
_NAMED = ", ".join(f"{c} := {c}" for c in _TEXTS)
_CHANGES = ", ".join(f"CASE WHEN v.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _TEXTS)

CONTACT_IDENTITIES = """, marks AS (
  SELECT contact, 'e' || email AS mark FROM tk WHERE contact IS NOT NULL AND email IS NOT NULL
  UNION SELECT contact, 'i' || {crm_id} FROM tk WHERE contact IS NOT NULL AND regexp_full_match({crm_id}, '[0-9]+')),
links AS (SELECT DISTINCT a.contact AS a, b.contact AS b FROM marks a JOIN marks b USING (mark)),
reach AS (SELECT DISTINCT contact AS a, contact AS b FROM tk WHERE contact IS NOT NULL
          UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
SELECT a AS contact, min(b) AS person, count(DISTINCT b) AS texts,
  (SELECT count(DISTINCT ticket_id) FROM tk WHERE contact = a) AS tickets, count(DISTINCT ticket_id) AS person_tickets
FROM reach JOIN tk ON tk.contact = b GROUP BY a"""

TICKET_HISTORY = f"""WITH a AS (SELECT DISTINCT ON (ticket_id, export_file) * FROM ticket_export),
s AS (SELECT ticket_id, exported_at, export_file, struct_pack({_NAMED}) AS v FROM a),
m AS (SELECT *, lag(v) OVER w AS b, row_number() OVER w AS nth FROM s WINDOW w AS (PARTITION BY ticket_id ORDER BY exported_at, export_file)),
c AS (SELECT *, CASE WHEN nth = 1 THEN [] ELSE list_filter([{_CHANGES}], lambda x: x IS NOT NULL) END AS changed FROM m),
r AS (SELECT *, sum(CASE WHEN nth = 1 OR len(changed) > 0 THEN 1 ELSE 0 END) OVER (
  PARTITION BY ticket_id ORDER BY exported_at, export_file) AS version FROM c),
g AS (SELECT ticket_id, version, min(exported_at) AS valid_from, count(*) AS exports, arg_min(changed, nth) AS changed, arg_min(v, nth) AS v
  FROM r GROUP BY ticket_id, version)
SELECT ticket_id, CAST(version AS INTEGER) AS version, valid_from,
  lead(valid_from) OVER (PARTITION BY ticket_id ORDER BY version) AS valid_to, exports, changed, {", ".join(f"v.{c} AS {c}" for c in _TEXTS)} FROM g"""

BACKLOG_FLOW = """, e AS (SELECT export_file, max(exported_at) AS exported_at,
  row_number() OVER (ORDER BY max(exported_at), export_file) AS k FROM tk GROUP BY export_file),
a AS (SELECT DISTINCT ticket_id, k, is_closed FROM tk JOIN e USING (export_file)),
states AS (SELECT e.k, ticket_id, arg_max(is_closed, a.k) AS closed, max(a.k) = e.k AS now FROM e JOIN a ON a.k <= e.k GROUP BY e.k, ticket_id),
moves AS (SELECT s.k, s.closed, p.closed AS before, s.now FROM states s LEFT JOIN states p ON p.k = s.k - 1 AND p.ticket_id = s.ticket_id)
SELECT export_file, exported_at, count(*) FILTER (WHERE NOT before) AS open_before,
  count(*) FILTER (WHERE before IS NULL AND NOT closed) AS new_open, count(*) FILTER (WHERE before IS NULL AND closed) AS new_closed,
  count(*) FILTER (WHERE NOT before AND closed) AS closed, count(*) FILTER (WHERE before AND NOT closed) AS reopened,
  count(*) FILTER (WHERE NOT closed) AS open_after FROM moves JOIN e USING (k) GROUP BY export_file, exported_at"""

_LATEST = """, latest AS (SELECT * FROM (SELECT DISTINCT * FROM tk)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, export_file DESC) = 1)"""

RECONTACT_AFTER_CLOSE = _LATEST + """, c AS (SELECT ticket_id, coalesce({resolution}, 'Sin dato') AS resolution, closed_ts,
  (SELECT min(o.created_ts) FROM latest o WHERE o.contact IS NOT NULL AND o.ticket_id <> l.ticket_id AND o.created_ts > l.closed_ts
   AND o.contact_name IS NOT DISTINCT FROM l.contact_name AND o.email IS NOT DISTINCT FROM l.email AND o.segment = l.segment) AS follow
  FROM latest l WHERE contact IS NOT NULL AND closed_ts IS NOT NULL),
h AS (SELECT resolution, CASE WHEN follow <= closed_ts + INTERVAL 7 DAY THEN (epoch_us(follow) - epoch_us(closed_ts)) / 3600000000.0 END AS hours FROM c)
SELECT resolution, count(*) AS closed, count(hours) AS recontacted, 100.0 * count(hours) / count(*) AS recontact_pct,
  median(hours) AS median_hours FROM h GROUP BY resolution"""

INCIDENT_SPIKES = _LATEST + """, d AS (SELECT ticket_id, CAST(created_ts AS DATE) AS day, category FROM latest WHERE created_ts IS NOT NULL),
p AS (SELECT ticket_id, day, unnest(string_split(category, ';')) AS piece FROM d),
n AS (SELECT day, category, count(*) AS tickets FROM (SELECT DISTINCT ticket_id, day, lower({piece}) AS category FROM p)
  WHERE category <> '' GROUP BY day, category),
days AS (SELECT CAST(unnest(generate_series(min(day) - 28, max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
every AS (SELECT day, category, coalesce(tickets, 0) AS tickets FROM days CROSS JOIN (SELECT DISTINCT category FROM n) LEFT JOIN n USING (day, category)),
w AS (SELECT *, avg(tickets) OVER b AS baseline, stddev_pop(tickets) OVER b AS spread FROM every
  WINDOW b AS (PARTITION BY category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, category, tickets, baseline, spread, CASE WHEN spread > 0 THEN (tickets - baseline) / spread END AS score
FROM w WHERE tickets > 0 AND day >= (SELECT min(day) + 28 FROM d)"""

TICKET_QUALITY_AUDIT = """, n AS (SELECT export_file, count(*) AS rows, count(DISTINCT ticket_id) AS tickets,
  count(*) FILTER (WHERE contact IS NULL) AS contact_missing,
  count(*) FILTER (WHERE created_at IS NOT NULL AND created_ts IS NULL) AS created_unreadable,
  count(*) FILTER (WHERE closed_at IS NOT NULL AND closed_ts IS NULL) AS closed_unreadable,
  count(*) FILTER (WHERE close_hms IS NOT NULL AND close_hours IS NULL) AS duration_unreadable,
  count(*) FILTER (WHERE close_hours < 0) AS duration_negative,
  count(*) FILTER (WHERE closed_ts < created_ts) AS closed_before_created FROM tk GROUP BY export_file),
u AS (UNPIVOT (SELECT * EXCLUDE (tickets), rows - tickets AS repeated_row FROM n) ON COLUMNS(* EXCLUDE (export_file, rows))
  INTO NAME problem VALUE affected)
SELECT export_file, problem, rows, affected, 100.0 * affected / rows AS affected_pct FROM u"""


def downloads_sql(tables: dict[str, tuple[str, dict[str, bool]]]) -> str:
    """The profile of downloads from each one's SQL and its columns (True: text)."""
    parts = []
    for name, (sql, columns) in tables.items():
        for i, (column, text) in enumerate(columns.items(), start=1):
            size = f"coalesce(sum(length({column})), 0)" if text else "NULL"
            parts.append(f"SELECT '{name}' AS download, {i} AS position, '{column}' AS column_name, count(*) AS records, "
                         f"count(nullif(CAST({column} AS VARCHAR), '')) AS filled, CAST({size} AS BIGINT) AS characters FROM ({sql})")
    return " UNION ALL ".join(parts)
