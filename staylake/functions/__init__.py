"""Shared expressions for models and reports, using only built-in Spark functions.

The helpers take and return Spark SQL strings. Spark plans SQL strings and ``Column`` trees the same
way, but a string needs one JVM call while a tree needs several per node, which adds seconds of
overhead for a wide model.
"""
