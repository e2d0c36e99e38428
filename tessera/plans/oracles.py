"""Expected-result SQL of the queries whose result plain SQL can state, gathered by query name.

Each statement lives beside its job as a module constant; they run on DuckDB over the
delivered tables registered as views under their names, and the tests compare them with
the Spark jobs.
"""

from __future__ import annotations


def oracle_queries() -> dict[str, str]:
    from tessera.plans import feed_sql, prepare_sql

    return {**feed_sql.QUERIES, **prepare_sql.QUERIES}
