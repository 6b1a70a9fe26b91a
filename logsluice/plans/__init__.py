"""End-to-end jobs. Each job is a function ``(spark, root) -> DataFrame`` that
reads the stored tables under ``root`` and returns its result.

Jobs that write (tables, collections, topics, offsets) put their output and
streaming checkpoints in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote, read back.
"""
