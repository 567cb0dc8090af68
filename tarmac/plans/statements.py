"""SQL statements over given tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import read_table


def query_tables(spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The result of one SQL query that calls the given DataFrames by their names.

    Any query will do: named subqueries, used or unused, with column lists, also
    one that is named like a table and reads it.  Nothing is registered in the
    session, so the names are free for other queries at the same time.  A subquery
    that is not used is never run.
    """
    given = {f"table_{i}": table for i, table in enumerate(tables.values())}
    names = ", ".join(f"`{name}` AS (SELECT * FROM {{{key}}})" for name, key in zip(tables, given, strict=True))
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {names} SELECT * FROM (\n{query}\n)" if tables else query, **given)


AIRLINES_ABOVE_MEAN_SQL = """
WITH fares (airline_id, price) AS (SELECT airline_id, price FROM flights WHERE price IS NOT NULL),
cheapest AS (SELECT min(price) AS price FROM fares),
means (airline_id, n_flights, avg_price) AS (
  SELECT airline_id, count(*), CAST(sum(price) AS DOUBLE) / count(*) FROM fares GROUP BY airline_id),
overall AS (SELECT CAST(sum(price) AS DOUBLE) / count(*) AS avg_price FROM fares)
SELECT a.airline_id, a.airline_name, m.n_flights, m.avg_price
FROM means m JOIN airlines a ON m.airline_id = a.airline_id
WHERE m.avg_price > (SELECT avg_price FROM overall)
"""


def airlines_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines whose mean fare is above that of all flights, by a statement of named subqueries."""
    return query_tables(spark, AIRLINES_ABOVE_MEAN_SQL, {name: read_table(spark, tables_dir, name) for name in ("flights", "airlines")})
