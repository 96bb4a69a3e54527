"""Watermarks in batch, and the lateness classes derived from them.

A stream's watermark is the largest event time seen so far minus a tolerated
delay, shared by all keys. In batch the arrival order is an explicit column, so
the watermark a row meets is a prefix maximum over rows that arrived before it
(``scan.prior_max``), minus the delay and 1 ms. Rows then fall into classes:

- row-late: ``ts < wm`` (diverted even if the window is still open);
- window-late: ``window_end - 1 ms <= wm`` (the window had fired);
- late but allowed: ``window_end - 1 ms <= wm < window_end - 1 ms + lateness``.
"""

from __future__ import annotations

from pyspark.sql import Column

from tidemark.functions.time import plus_ms


def window_closed(window_end: Column, wm: Column) -> Column:
    """True when a window had already fired at the watermark: ``end - 1 ms <= wm``."""
    return wm.isNotNull() & (plus_ms(window_end, -1) <= wm)


def beyond_lateness(window_end: Column, wm: Column, lateness_ms: int) -> Column:
    """True when even the allowed lateness has passed: ``end - 1 ms + lateness <= wm``."""
    return wm.isNotNull() & (plus_ms(window_end, lateness_ms - 1) <= wm)
