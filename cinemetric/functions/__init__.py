"""Column expressions: parsers and derivations that stay inside the JVM.

Every function here takes and returns ``pyspark.sql.Column`` objects built from
``pyspark.sql.functions``, so they fuse into whole-stage code generation and
never run Python per row.
"""
