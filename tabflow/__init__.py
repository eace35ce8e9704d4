"""tabflow: the data work around a tabular churn classifier, as Spark jobs.

Subpackages:

* ``sources``   - readers and writers with declared schemas (tables, metric logs,
                  run directories, JDBC).
* ``functions`` - column expressions shared by the operators (number parsing,
                  keyed hashing, label mapping, the customer vocabulary).
* ``operators`` - DataFrame -> DataFrame operators: cleaning, features, sampling,
                  evaluation, monitoring, tracking reports, registry changes,
                  training and scoring.
* ``plans``     - whole jobs of (spark, tables_dir) that read the stored tables and
                  compose operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
