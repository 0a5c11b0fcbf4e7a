"""riskframe: credit-risk and market analytics as Spark DataFrame jobs.

Modules:

- ``sources``: declared table schemas, readers and ingest jobs.
- ``functions``: column-level helpers (safe division, percent parsing,
  special functions for distribution scoring).
- ``operators``: DataFrame-to-DataFrame building blocks (filters, labels,
  joins, aggregates, windows, globally ordered running totals, features,
  distributions).
- ``models``: default models fitted with Spark aggregates and MLlib.
- ``plans``: end-to-end jobs that read tables from a data folder.
- ``streaming``: Structured Streaming versions of the history snapshot,
  order numbering, open orders and message routing jobs.
"""

__version__ = "0.1.0"
