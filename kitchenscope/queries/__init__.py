"""Named queries over a data directory containing one `<table>.parquet` per input table.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that run a job
write its output to a scratch directory. In each topic package, `<query>.sql` holds the equivalent
SQL, which serves as documentation and as a reference for the tests.
"""
