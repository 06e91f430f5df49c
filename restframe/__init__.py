"""Spark jobs for reading and writing data through self-describing REST services.

See `restframe.jobs` and `restframe.streaming` for end-to-end jobs, `restframe.operators` for individual
transformations, and `restframe.queries` for examples of both.
"""

__version__ = "0.1.0"
