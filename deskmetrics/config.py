"""Labels, match phrases and thresholds shared by the reports.

Data values stay in the language of the source system (Spanish), so the
phrases below are matched against ticket text as it is exported.
"""

from __future__ import annotations

from dataclasses import dataclass

# Contact segments.
SEGMENT_SPECIALIST = "Especialista"
SEGMENT_STAFF = "Interno / Staff"
SEGMENT_EXTERNAL = "Cliente externo"
SEGMENTS = (SEGMENT_SPECIALIST, SEGMENT_STAFF, SEGMENT_EXTERNAL)

# Label used for a missing value in distributions and filters.
NO_DATA = "Sin dato"

# Default e-mail domain of the company's own staff.
DEFAULT_COMPANY_MARKER = "staff.example"

# Phrases matched on lower-cased text.
UNANSWERED_PHRASE = "sin respuesta"
ESCALATED_PHRASE = "escalar a it"
CLOSED_BY_IT_PHRASE = "cerrado por it"
RESOLVED_PHRASE = "resuelto exitoso"
SLA_CLOSE_ON_TIME_PHRASE = "ans completado a tiempo"
DEFAULT_PRIORITY_PHRASE = "media"
SLA_ON_TIME_PHRASE = "a tiempo"
SLA_OVERDUE_PHRASE = "vencido"
SLA_LATE_PHRASE = "tarde"

# First-response SLA classes.
SLA_CLASS_ON_TIME = "A tiempo"
SLA_CLASS_OVERDUE = "Vencido"
SLA_CLASS_NO_DATA = NO_DATA

# Check log phrases.
CHECK_DONE_PHRASE = "Realizada"
CHECK_BAD_PHRASE = "malo"
CHECK_GOOD_PREFIX = "bueno"

# Telemetry row kind counted as a specialist.
KIND_SPECIALIST = "Especialista"

# Incident metrics of the telemetry report, in report order.
INCIDENT_METRICS = ("conn_loss", "call_errors", "audio_video", "reloads", "network", "js_errors")

# Severity tiers of an incident type by its rounded share of all events.
TIER_CRITICAL = "Crítico"
TIER_HIGH = "Alto"
TIER_MEDIUM = "Medio"
TIER_LOW = "Bajo"

# Finding levels, most severe first.
LEVEL_CRITICAL = "critico"
LEVEL_ALERT = "alerta"
LEVEL_OK = "ok"
LEVEL_INFO = "info"
LEVEL_ORDER = (LEVEL_CRITICAL, LEVEL_ALERT, LEVEL_OK, LEVEL_INFO)

# Text cells read as missing when files are ingested.
NA_TOKENS = ("", "NA", "N/A", "null", "None", "nan", "#N/A")

# Spreadsheet cell limit used when sanitising text for export.
EXPORT_TEXT_LIMIT = 32000

# Default CRM ticket board.
DEFAULT_PIPELINE = "5550101"


@dataclass(frozen=True)
class Thresholds:
    """Levels at which findings change severity (percentages unless noted)."""

    unanswered_critical: float = 40.0
    unanswered_alert: float = 25.0
    worst_category_critical: float = 70.0
    leak_min_tickets: int = 5
    repeater_alert_tickets: int = 3
    priority_null_alert: float = 10.0
    priority_medium_alert: float = 70.0
    resolution_healthy: float = 40.0
    p90_close_days_alert: float = 5.0
    backlog_alert_open: int = 5
    pareto_top_n: int = 10


DEFAULT_THRESHOLDS = Thresholds()
