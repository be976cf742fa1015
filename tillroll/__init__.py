"""tillroll: retail sales analytics on Spark.

A star schema of sales (receipts), stores (outlets), products (goods) and
customers (shoppers) is loaded from a raw receipts feed, reported on, and
watched for store revenue drops. Every operator is a plain function from
DataFrames to a DataFrame built from Spark's own DataFrame functions, so
Catalyst plans it and Tungsten runs it; only writers run actions.

Layout:
    functions  column expressions (calendar, money, text)
    sources    fixed schemas, readers and writers
    operators  reusable building blocks (version resolution, validation,
               rule lookups, sketches, basket mining, graph components)
    plans      the user-level reports, checks, loaders and models
    streaming  Structured Streaming versions of the load and the reports
    jobs       each query bound to a folder of tables: (spark, folder) -> DataFrame
"""

__version__ = "0.1.0"
