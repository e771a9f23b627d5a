"""Every job and report, exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of input tables (see ``sources.tables``) and is never written to. Each job runs end to end
against a sandbox warehouse in scratch space, so these functions serve as dry runs. To persist the results, call the
job in ``lotledger.plans`` with your own warehouse.

``sql/`` contains independent DuckDB SQL reference implementations of most queries. The tests compare the results.
"""
