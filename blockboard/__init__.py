"""Trailing-window leaderboard and share reports over relay delivery tables.

The library counts delivered payloads per builder key over a trailing window
or for every daily tick of a date range, ranks the busiest keys with an
``others`` remainder, resolves keys to organisations through an alias table
with fallback labels, prints shares as text, renders ready-to-post digests and
publishes them to partitioned tables.  Everything runs as Spark DataFrame or
Structured Streaming jobs.

Layout:

* ``functions``  -- Column helpers: time bounds and daily ticks, key labels,
  exact percentages.
* ``operators``  -- DataFrame -> DataFrame building blocks: window filter,
  counts, labels, ranking, digests, data-quality checks, sketches.
* ``sources``    -- declared schemas and readers for the four relay tables.
* ``sinks``      -- partitioned report tables, idempotent merges.
* ``streaming``  -- streaming daily counts, reports and ingest.
* ``plans``      -- the runnable jobs, each a function of
  ``(spark, source_folder, **parameters)`` returning a DataFrame.
"""

__version__ = "0.1.0"
