"""Help-desk analytics on Spark.

Turns ticket exports, CRM JSON pages and specialist telemetry into clean
tables and the reports a support team reads: unanswered rates, repeat
contacts, SLA compliance, time-to-close statistics, incident breakdowns and
rule-based findings.  Every operator takes and returns a lazy ``DataFrame``.
"""

__version__ = "0.1.0"
