"""claimbench: evaluate a binary essentiality scorer against labelled patent claims on Spark.

The library reads the relational tables of a claim-scoring system (projects, patents,
claims, scoring jobs, their results and ground-truth labels), selects the scoring that an
evaluation should trust, turns scores into predictions and reports classification
figures. Every operator takes and returns DataFrames, so the same code runs on a laptop
and on a cluster; nothing is collected except single parameter values and final reports.

Layout:

- ``sources``   table scans with declared schemas, label sheets, manifests and sinks
- ``functions`` column expressions: score parsing, prediction, report formatting
- ``operators`` DataFrame operators: filters, joins, label handling, latest-job choice,
                sampling, ranking, metrics, inspection, record checks
- ``plans``     the end-to-end jobs, each a function of ``(spark, source_dir)``
- ``streaming`` incremental maintenance of latest scores and metrics
"""

__version__ = "0.1.0"
