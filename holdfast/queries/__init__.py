"""Ready-made queries, by topic. Each takes a session and a source, and returns a DataFrame.

The source is the folder of the exports, read under the default settings. Give ``Models`` instead for other
settings, or ``Warehouse.models()`` to answer from stored marts. Queries that store tables also take a ``target``
folder, and use scratch space without one.

Beside most queries lies a ``.sql`` file that states the same result plainly, for DuckDB. The tests hold
the two against each other; see ``definitions``.
"""
