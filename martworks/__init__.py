"""martworks: a layered customer and order warehouse built on Spark DataFrames.

The package turns raw customer and order change logs into order and customer marts,
loads fact tables incrementally, keeps type-2 change history with point-in-time reads,
stores pre-aggregated KPI summaries and evaluates declarative data-quality rules.

Layout:

* ``martworks.sources``   - declared schemas, readers and table writers (load strategies).
* ``martworks.functions`` - column expressions: tiers, flags, date parts, date filters.
* ``martworks.operators`` - reusable DataFrame operators: latest row per key, skew-safe
  running sequences, SCD2 merges, history analysis, quality checks.
* ``martworks.plans``     - the warehouse models and the jobs that run them end to end.
* ``martworks.streaming`` - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
