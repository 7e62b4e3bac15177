"""Sinks whose writes can be retried after a failure without duplicating rows."""
