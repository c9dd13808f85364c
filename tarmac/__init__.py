"""tarmac: a flight-delay lakehouse on Spark.

Raw flight records flow through a bronze table (day-batched ingest), a silver
table (rule-based cleaning, derived features, insert-only merges, clustered and
compacted layout), gold marts (grouped delay means and a machine-learning
feature table) and into distributed training, tuning and evaluation of delay
classifiers and regressors with Spark MLlib.

Subpackages:

* ``functions`` - column expressions: cleaning rules, derived features, parsing.
* ``sources`` - readers and writers: flight records, landed CSV files, tables,
  the model-run registry.
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks: merges,
  batching, exact sampling and splitting, layout rewrites, metrics.
* ``ml`` - MLlib estimators for the feature encoding and the delay models.
* ``plans`` - the jobs, each a function of ``(spark, input_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and merge jobs.
"""

__all__ = ["functions", "sources", "operators", "ml", "plans", "streaming"]
