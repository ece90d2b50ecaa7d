"""runlens: monitoring analytics for automation-bot runs, built on Spark DataFrames.

The package cleans hand-typed run logs, resolves free-text client references to tax
IDs, builds a star schema of clients, tools and runs, works out which runs should
have happened each month, and reports compliance, success rates and data quality.

Layout:
    functions/  Column -> Column expressions (cleansing, parsing, recoding, measures)
    operators/  DataFrame -> DataFrame building blocks (joins, dedup, reports, scans)
    sources/    table loading with declared schemas, CSV/JDBC/workbook I/O, publishing
    plans/      the model builders and one job per published dataset
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
