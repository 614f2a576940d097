"""equilens: representation and customer analytics as Spark DataFrame operators.

The library cleans coded fact tables, labels them from codebooks and computes
exact shares, gaps, trends, rankings, cross-tabs and origin-to-destination
flows.  Everything is expressed with the DataFrame API so that Catalyst plans
it: filters reach the Parquet scan, codebook joins are broadcast, aggregations
combine map-side, and no Python runs per row.

Layout
------
functions/  column expressions (exact percentages, text normalisation, dates)
sources/    typed scans, raw-line parsing, publishing and checkpointing
operators/  generic DataFrame -> DataFrame operators (shares, trends, ranks...)
plans/      the studies: codebooks and analyses built from the operators
jobs/       runnable jobs of (spark, tables_dir) -> DataFrame, one per report
streaming/  continuous ingestion of delivery files
"""

__version__ = "0.1.0"
