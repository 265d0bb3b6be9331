"""Job entry points that run against a directory of captured tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Any output is
written to a new location under the session's shared checkpoint directory; the captured tables are
never modified. Each module has a companion `_sql` module that independently defines its expected
results in DuckDB SQL, for the tests.
"""
