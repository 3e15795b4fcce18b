"""DataFrame -> DataFrame transforms.

They read no tables and write no results; a few write an intermediate table
under ``spark.checkpoint.dir`` (``session.materialize``) when one result feeds
two branches of a plan.
"""
