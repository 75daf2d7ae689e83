"""farebox: auditing, cleaning and analysing taxi trip records on Spark.

The package is a set of DataFrame-to-DataFrame operators and jobs:

* ``farebox.sources``   read raw trip tables, delivered text files and the
                        partitioned clean table; register them in the catalog.
* ``farebox.functions`` column expressions (periods, speeds, safe statistics).
* ``farebox.operators`` generic operators: one-scan check counts, shares of
                        total, bands, quantiles, correlation, linear fits.
* ``farebox.plans``     the trip study itself: audit checks, load rules,
                        cleaning, analyses and delivered-file handling.
* ``farebox.streaming`` the same jobs as Structured Streaming queries.
* ``farebox.queries``   one function per named query, taking a SparkSession
                        and the folder that holds the input tables.
"""

__version__ = "0.1.0"
