"""vigilo: supervisory-return preparation and checking on Spark.

The package turns the recurring work behind a bank's supervisory returns into
DataFrame jobs: cutting one version of one period out of snapshot tables,
running declarative rule suites and accounting identities in a fixed number of
passes, reconciling submissions with their sources, grouping exposures over
connected parties, and reading and writing the XML that supervisors exchange.

Subpackages
-----------
functions   column expressions (code cleaning, fixed-width numbers, dates, ...)
sources     table scans, file readers and writers
operators   relational helpers, the check engine, reconciliation and preparation
plans       the reporting jobs, each a function of (spark, data_dir)
streaming   incremental jobs that keep results current as files arrive
"""

__version__ = "0.1.0"
