"""feedhouse: load raw review-site change feeds into an analytics-ready star schema with Spark.

Layers, from raw to published:

* ``sources``   - declared-schema readers for the feeds, JSON array / JSON Lines files,
                  queued messages, and the versioned Parquet storage used by the loads.
* ``functions`` - column expressions: list splitting, strict time parsing, clock text, row diffs.
* ``operators`` - reusable DataFrame operators: keep-latest dedup, snapshot upsert, type-2 merge,
                  history expansion, graph components, near-duplicate search, sampling.
* ``plans``     - the jobs: staging, warehouse loads, serving tables, reports.
* ``streaming`` - the same jobs driven by Structured Streaming, one micro-batch per load.
"""

__version__ = "0.1.0"
