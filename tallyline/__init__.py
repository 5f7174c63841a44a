"""tallyline: Spark jobs for keyed, dated case counts.

The library turns saved API pages and flat extracts into typed tables, finds the
latest region-level report per key, publishes those rows as JSON messages,
validates and upserts the message stream into a keyed store field by field, and
answers threshold queries whose results can be saved.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters to the scan, prune columns
and pick join strategies; the same operators serve batch and streaming jobs.
"""

__version__ = "0.1.0"
