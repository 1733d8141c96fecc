"""Job entry points.

A job is a function with the signature ``(spark, data_dir, out_dir=None, *, settings...)`` that
writes its outputs and returns its result as a DataFrame. Each module lists its jobs in ``__all__``,
and each is also a ``python -m reelwise`` subcommand. Stages and ``publish_*`` functions are steps
shared between jobs. A step reads the tables of upstream stages, first building any that are stale
or missing from ``out_dir``.
"""
