"""wordloom: term-frequency analytics over large text collections on Apache Spark.

The library reads text (folders of text files or any table with a text column),
cleans it, counts words over the corpus and within works, ranks the most frequent
ones with deterministic tie-breaking and writes ranked text reports.  Every step is
a DataFrame transformation built from Spark built-in expressions, so Catalyst plans
the whole job and the work is spread over the cluster.

Sub-packages:

- ``functions``: Column -> Column helpers (case folding, punctuation, digits,
  user patterns, file names).
- ``sources``: readers for tables, text folders, rule lists and reports.
- ``operators``: DataFrame -> DataFrame steps (current corpus, tokens, counts,
  ranking, checks, merges, estimates, models).
- ``sinks``: report and counts writers.
- ``plans``: end-to-end jobs and the table-level queries.
- ``streaming``: incremental ingestion and running counts with Structured Streaming.
"""

from wordloom.settings import CleaningSettings

__all__ = ["CleaningSettings"]
