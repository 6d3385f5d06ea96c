"""Structured Streaming operators: watermarks, windows, running totals and panes."""
