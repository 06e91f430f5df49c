"""Ready-to-run jobs over a directory of application tables (see `sources.tables`).

Each query takes `(spark, data_dir)` and returns a DataFrame; `index.all_queries` lists them. Jobs that send
requests use a transport that replays the directory's logs, and jobs that persist tables write them to a new
scratch directory under `spark.checkpoint.dir`. The queries also serve as usage examples for the library.
"""
