"""Predefined queries that run the operators and jobs on a directory of archived datasets.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Any data it writes goes to a new
:class:`~quayside.workspace.Workspace`. The ``*_SQL`` constant next to a query is an independent reference
implementation in DuckDB SQL, and the tests compare the two results.
"""
