"""Column expressions: JVM-side building blocks shared by every operator."""

from deskmetrics.functions.text import strip, lower_strip, pct, rnd, no_data
from deskmetrics.functions.contact import extract_email, clean_name, contact_segment
from deskmetrics.functions.durations import hms_to_hours, hours_between, ms_to_hours
from deskmetrics.functions.dates import parse_timestamp
from deskmetrics.functions.numeric import to_number, to_metric
from deskmetrics.functions.labels import sla_class, severity_tier

__all__ = [
    "strip", "lower_strip", "pct", "rnd", "no_data",
    "extract_email", "clean_name", "contact_segment",
    "hms_to_hours", "hours_between", "ms_to_hours", "parse_timestamp",
    "to_number", "to_metric", "sla_class", "severity_tier",
]
