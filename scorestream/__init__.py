"""scorestream: batch and streaming score analytics on Apache Spark.

The package parses raw score log lines and typed score feeds, totals scores per
user or team, cuts them into event-time windows and publishes early, on-time and
late results with bounded lateness, all as DataFrame and Structured Streaming
operators.

Sub-packages:

* ``functions`` - column expressions: the line grammar, event time, windows, rendering.
* ``sources``   - reading lines and feeds, in batch and as streams, and the sinks.
* ``operators`` - batch operators: ingest, validation, keyed and windowed totals.
* ``streaming`` - watermarks, lateness bounds, running totals and window panes.
* ``plans``     - the end-to-end jobs that compose the operators over stored tables.
"""

from scorestream.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
