"""DataFrame operators: each takes and returns DataFrames and stays lazy unless
its docstring says it materializes an intermediate table."""
