"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

Jobs that save something also take `output_dir`; without it they save to a new folder inside the
cluster's shared checkpoint folder. Beside each module, `<module>_sql` states in DuckDB SQL what its
jobs return, for the tests to compare them with.
"""
