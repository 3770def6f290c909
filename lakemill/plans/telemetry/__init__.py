"""Logs, spans and metrics emitted by routines."""
