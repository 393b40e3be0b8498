"""twinlake: profile lakehouse tables, generate synthetic twins of them, measure how
close the twins are, and train baseline decision trees, all as Spark DataFrame jobs.

Subpackages:

* ``functions`` - column expressions and helpers shared by every job (column kinds,
  missing-value rules, exact value keys, running totals, seeded uniforms, normal CDF).
* ``sources``   - catalog folders, CSV and text sinks, the profile store, ingestion.
* ``operators`` - profiling, synthesis, comparison, models and report lines.
* ``plans``     - whole jobs over a catalog folder (profile, synthesize, compare, model,
  report) and the end-to-end workflow.
* ``streaming`` - the claim feed and the streaming profile.
"""

__version__ = "0.1.0"
