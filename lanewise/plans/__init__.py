"""Named queries and jobs: functions of ``(spark, data_dir)`` that wire sources to operators.

Each module has a companion ``*_sql`` module with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests validate the Spark plans against those queries.
"""
