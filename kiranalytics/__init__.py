"""kiranalytics: customer and order analytics for a retail business on Apache Spark.

The package turns daily customer (CSV) and order (XML) deliveries into clean,
keyed tables and computes repeat-customer, trend, regional, customer-value,
churn and data-quality results as lazy Spark DataFrames.

Layout:
  functions/  column expressions (mobile normalization, lenient number and
              time parsing, name cleaning, masking, calendar fields)
  sources/    stored-table readers, feed-file parsers and sinks
  operators/  validation, joins, KPIs, quality checks, report datasets,
              upserts and retention
  plans/      end-to-end runs (files to KPIs, tables to KPIs, full refresh)
              and the named jobs that read a folder of tables
  streaming/  the incremental daily load as a Structured Streaming query
"""

__all__ = ["config"]
