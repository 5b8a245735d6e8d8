"""Customer analytics on Spark DataFrames.

Three domains share one toolkit:

* loyalty: purchases priced against a menu, members and their join dates;
* delivery: raw order lines and deliveries with messy text, cleaned once into
  typed staging tables that every delivery analysis reads;
* subscriptions: plan-change histories turned into intervals, snapshots,
  transitions and cohorts.

Jobs in :mod:`patronage.plans` are pure ``DataFrame -> DataFrame`` functions
built only from Spark's own operators, so Catalyst keeps filters and column
pruning at the Parquet scan and whole-stage codegen runs the expressions.
Each job also has a ``run_*`` function of ``(spark, root)`` that reads the
tables from a folder of Parquet files.
"""

__version__ = "0.1.0"
