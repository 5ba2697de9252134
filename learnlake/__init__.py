"""learnlake: compile learning-platform exports into research tables with Spark.

The package turns per-course LMS exports (gradebooks and rosters), content
catalogs and learner event dumps into sixteen validated research tables,
restricts them to consenting courses, publishes them per academic year and
runs analyses over them. Every step is a Spark DataFrame plan.

Sub-packages:

- ``sources``: readers for raw exports, catalogs, events and published tables.
- ``functions``: column expressions (parsing, UUID checks, CSV rendering).
- ``operators``: DataFrame-to-DataFrame building blocks (flattening, keys,
  published-table builders, validation, consent, analytics).
- ``plans``: end-to-end jobs that read inputs and produce results.
- ``streaming``: Structured Streaming ingestion and live aggregates.
"""

__version__ = "0.1.0"
