"""Ticket, telemetry and check operators: lazy ``DataFrame -> DataFrame`` functions."""
