"""Month-by-month recurrences as a JVM-side fold.

Some model quantities depend on the previous month's *result* (a balance
rolled forward, a yield blended with last month's yield), which windows
cannot express.  ``fold_months`` groups each key's months into one array,
runs ``aggregate`` over it from an opening state and returns one row per
month again.  The work is partitioned by key, every group is bounded by
the forecast horizon (not by data size), and the plan has a fixed size
whatever the horizon.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetry.functions.columns import let


def fold_months(
    df: DataFrame,
    keys: Sequence[str],
    seed: dict[str, Column],
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Run a recurrence over the months of every key.

    ``df`` holds one row per key and month ``t`` (dense: every month the
    recurrence visits).  ``seed`` gives the opening state as aggregate
    expressions over the key's rows, e.g. ``F.first("opening")``; its order
    fixes the state's field order.  ``step(state, x)`` returns the next
    state as one struct whose fields are the seed's names, in order, where
    ``state`` is the previous month's state and ``x`` the month's row.  Each
    field must keep the type of its seed.  The result has the columns of
    ``df`` and the state fields, one row per month; the months travel
    through the fold, so nothing is joined back afterwards.
    """
    names = list(seed)
    values = [c for c in df.columns if c not in keys and c != "t"]
    grouped = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("t").cast("int").alias("t"), *values))).alias("_months"),
        *[v.alias(f"_seed_{k}") for k, v in seed.items()],
    )
    fields = {f.name: f.dataType for f in grouped.schema.fields}
    # Every state field may become NULL (e.g. a division by zero), so the state type is nullable throughout.
    state_type = T.ArrayType(T.StructType(
        [T.StructField(k, _nullable(fields[f"_seed_{k}"]), True) for k in names]), True)
    start = F.array(F.struct(*[F.col(f"_seed_{k}").alias(k) for k in names])).cast(state_type)

    def merge(acc: Column, x: Column) -> Column:
        return let(step(F.element_at(acc, -1), x), lambda nxt: F.concat(acc, F.array(nxt)))

    states = F.aggregate(F.col("_months"), start, merge, lambda acc: F.slice(acc, 2, F.size(acc) - 1))
    return (
        grouped.select(*keys, "_months", states.alias("_states"))
        .select(*keys, F.inline(F.arrays_zip("_months", "_states")))
        .select(*keys, "_months.*", "_states.*")
    )


def _nullable(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_nullable(dt.elementType), True)
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable(f.dataType), True) for f in dt.fields])
    return dt
