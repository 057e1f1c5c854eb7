"""Jobs that read the lifecycle tables under a folder and run the operators.

Every job is a function ``job(spark, data_dir, **params)`` returning a
DataFrame.  Parameters default to the values the serving stack uses.
"""
