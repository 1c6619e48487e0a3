"""Predefined queries over a data directory. Each is a function of ``(spark, data_dir)``.

``flowscope.queries.tables`` describes the directory layout. Each module has a ``<module>_sql``
counterpart with equivalent DuckDB SQL for its deterministic queries; the tests compare the two.
"""
