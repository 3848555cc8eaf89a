"""Survey participation and score analytics on Spark.

The package turns seven survey tables (questions, survey templates, surveys, segments,
tags called filters, responses and tag links called filterships) into participation
rates, cell scores and answer distributions for any number of organizations at once.

Layout:

- ``sources``: declared schemas, parquet and JDBC readers, the validated snapshot load.
- ``functions``: column expressions (question types, submission flag, safe ratios).
- ``operators``: reusable plan fragments (size-checked joins, the data model, cells,
  histograms, connected components).
- ``plans``: the reports and analyses, one function per result.
- ``sinks``: CSV report writers, per-organization export.
- ``streaming``: Structured Streaming versions of the running reports.
"""

from canvass.sources.tables import SurveyTables, read_parquet_tables

__all__ = ["SurveyTables", "read_parquet_tables"]
