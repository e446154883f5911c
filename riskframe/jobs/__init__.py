"""Job entry points. Each job takes a SparkSession and a folder of input tables, and returns its main result.

Jobs that write results also take `output`; see `riskframe.sources.folders` for the layout. If it is omitted, results
are written to a new folder under `spark.checkpoint.dir`.
"""
