"""tidyfeed: curate noisy review feeds into versioned training text on Spark.

The package is organised the way the work flows:

* ``tidyfeed.functions`` - column expressions: text normalization, e-mail and
  phone redaction, the rule predicates, the quality score, time parsing.
* ``tidyfeed.operators`` - DataFrame-to-DataFrame steps: annotation under each
  curation profile, first-valid and first-arrival deduplication, counters,
  reports, label handling, sketches and table synthesis.
* ``tidyfeed.sources`` - readers for the typed feed and landed JSON Lines, and
  the sinks that write curated outputs.
* ``tidyfeed.plans`` - end-to-end jobs (batch, incremental, audited) and the
  named queries built on them.
* ``tidyfeed.streaming`` - Structured Streaming versions of the curation jobs.
"""

__version__ = "0.1.0"
