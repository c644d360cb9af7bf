"""Jobs and reports, each exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the input tables. Queries that write create a new lake under
`spark.checkpoint.dir` and return the data read back from it. Queries that can be expressed in
plain SQL have a reference statement in `sql/`, and the tests compare the two results.
"""
