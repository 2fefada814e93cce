"""Warehouse models and the jobs that run them.

* ``marts``            - the models as DataFrame functions.
* ``context``          - a run's inputs, clock and storage helpers.
* ``source_jobs``      - filtered reads, previews and scans of the change logs.
* ``mart_jobs``        - the stored and published marts.
* ``history_jobs``     - type-2 history: snapshots, merges, replays and analysis.
* ``incremental_jobs`` - incremental fact loads and summary refreshes.
* ``load_jobs``        - table loads: full, append, upsert, partition reload, evolving.
* ``quality_jobs``     - rule reports, the fail-fast gate and the quarantine split.
* ``analysis_jobs``    - late-arrival impact and cohort retention.
* ``warehouse``        - the whole build and the resumable nightly refresh.
* ``*_sql``            - reference SQL of the jobs, for DuckDB, used by the tests.
"""
