"""recordyard: Spark jobs over team-chat records, request logs and store inventories.

The package is organised the way a Spark job is assembled:

* ``sources``   - table schemas, scans and file sources/sinks;
* ``functions`` - column expressions (JSON bodies, validation rules, number
  parsing, id generation) that stay inside Spark's JVM codegen;
* ``operators`` - reusable DataFrame -> DataFrame building blocks (reads,
  joins, aggregates, bulk changes, ordered folds);
* ``plans``     - the named jobs: each takes a SparkSession and the folder
  holding the tables and returns the job's result DataFrame;
* ``streaming`` - Structured Streaming forms of the stateful jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
