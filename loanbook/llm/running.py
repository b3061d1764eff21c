"""Running totals over groups of any size."""

from pyspark.sql import Column, DataFrame, Window, functions as F


def running_totals(rows: DataFrame, group: str, piece: str, order: list, totals: dict[str, Column],
                   falling: bool = False) -> DataFrame:
    """``rows`` with, for each of ``totals``, its sum over the rows of the group up to this one.

    A group is cut into pieces, numbered by the column ``piece`` in the order of its rows (with ``falling``,
    in reverse order). Sums run inside the pieces at once and start from the total of the pieces before,
    so that no task needs all rows of a group.
    """
    inside = Window.partitionBy(group, piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = (Window.partitionBy(group).orderBy(F.desc(piece) if falling else F.asc(piece))
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = rows.groupBy(group, piece).agg(*[F.sum(c).alias(name) for name, c in totals.items()])
    carried = sums.select(group, piece, F.count("*").over(before).alias("_pieces"),
                          *[F.sum(name).over(before).alias(f"_{name}") for name in totals]).where("_pieces > 0")
    running = rows.withColumns({f"_own_{name}": F.sum(c).over(inside) for name, c in totals.items()})
    return (running.join(carried, [group, piece], "left")
            .withColumns({name: F.col(f"_own_{name}") + F.coalesce(f"_{name}", F.lit(0)) for name in totals})
            .select(*[c for c in rows.columns if c not in totals], *totals))
