"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

_ROUTE = "_route"


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform ``rows.join(lookup, on, how)`` so that skewed keys in ``rows`` can always be split.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and no downstream operator relies on the join's partitioning. That excludes joins
    preceded or followed by an aggregation on the same key. Adding a redundant join key gives the
    join its own partitioning. Spark can still broadcast a side it estimates to be small enough.
    Join keys must have the same types on both sides.
    """
    join_keys = [on] if isinstance(on, str) else on
    # One bit is enough and adds negligible overhead to a compressed shuffle.
    route_key = F.hash(lit(how), *join_keys) > 0
    left_df = rows.withColumn(_ROUTE, route_key)
    return left_df.join(
        lookup.withColumn(_ROUTE, route_key), [*join_keys, _ROUTE], how
    ).drop(_ROUTE)
