"""shoplens: web-shop clickstream and sales analytics on Spark DataFrames.

Sub-packages:

- ``sources``   declared schemas, strict table readers, text normalisation, output folders
- ``functions`` column expressions shared by the reports (rates, Sunday weeks, date bounds, channel rules)
- ``operators`` parameterised DataFrame -> DataFrame building blocks (session facts, landings, funnels, paths, ...)
- ``plans``     the named shop reports and whole report jobs, each a function of (spark, tables_dir)
- ``streaming`` Structured Streaming ingest and live daily traffic
"""

__version__ = "0.1.0"
