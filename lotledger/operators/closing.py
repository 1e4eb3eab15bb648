"""Compute exact percentiles of violation closing time across each manager's lots.

Joining managers to every duration would fan out on lots with many managers and many violations. However,
a duration's rank for a manager is at least its rank within the lot, and at most that rank plus the number
of durations in the manager's other lots. Each lot's sorted durations are therefore split into pages, and
only pages that can contain a percentile are joined. The rest are just counted as below or above it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile,
    sequence,
    stack,
    when,
)

from lotledger.operators.relational import join_on
from lotledger.operators.violations import VIOLATION_CLASSES
from lotledger.workspace import materialize

PERCENTILES = {"median_days": 0.5, "p90_days": 0.9}
PAGE_SIZE = 128

_LOT = ["bbl", "violation_class"]
_MANAGER = ["manager", "violation_class"]
_BELOW_ALL, _ABOVE_ALL = -1, 2**31 - 1


def _paginate_histogram(histogram: DataFrame, page_size: int) -> DataFrame:
    """Split each lot's sorted durations into pages and return the `count` per `page` and `days` value."""
    end, page = col("end"), col("page")
    start = end - col("count")
    cumulative_count = F.sum("count").over(Window.partitionBy(*_LOT).orderBy("days"))
    return (
        histogram.filter(isnotnull("days"))
        .withColumn("end", cumulative_count)
        .withColumn(
            "page",
            explode(sequence(floor(start / page_size), floor((end - 1) / page_size))),
        )
        .withColumn(
            "count",
            least(end, (page + 1) * page_size) - greatest(start, page * page_size),
        )
    )


def _narrow_to_percentiles(
    manager_lots: DataFrame, histogram: DataFrame, page_size: int
) -> DataFrame:
    """Return a reduced (`days`, `count`) histogram per manager and `fraction` that preserves that percentile."""
    duration_count = col("timed")
    rank = col("fraction") * (col("timed_count") - 1)
    first_page = floor(
        greatest(floor(rank) - (col("timed_count") - duration_count), lit(0))
        / page_size
    )
    last_page = floor(least(ceil(rank), duration_count - 1) / page_size)
    lot_fractions = manager_lots.filter(duration_count > 0).withColumn(
        "fraction", explode(lit(list(PERCENTILES.values())))
    )

    candidate_pages = lot_fractions.withColumn(
        "page", explode(sequence(first_page, last_page))
    )
    in_range = join_on(
        candidate_pages, _paginate_histogram(histogram, page_size), [*_LOT, "page"]
    ).select(*_MANAGER, "fraction", "days", "count")
    count_below = first_page * page_size
    count_above = duration_count - (last_page + 1) * page_size
    out_of_range = lot_fractions.select(
        *_MANAGER,
        "fraction",
        stack(lit(2), lit(_BELOW_ALL), count_below, lit(_ABOVE_ALL), count_above)
    )
    return in_range.union(out_of_range).filter(col("count") > 0)


def compute_closing_times(
    portfolios: DataFrame, current_violations: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the violation count, count of known closing times and their `PERCENTILES` per manager and class."""
    days = datediff("status_on", "inspected_on")
    duration = when((col("violation_status") == "CLOSED") & (days >= 0), days).alias(
        "days"
    )
    histogram = materialize(current_violations.groupBy(*_LOT, duration).count()).filter(
        col("violation_class").isin(*VIOLATION_CLASSES)
    )
    lot_counts = histogram.groupBy(*_LOT).agg(
        F.sum("count").alias("violations"),
        F.sum(when(isnull("days"), 0).otherwise(col("count"))).alias("timed"),
    )
    manager_lots = materialize(join_on(portfolios, lot_counts, ["bbl"]))
    totals = manager_lots.groupBy(*_MANAGER).agg(
        F.sum("violations").alias("violation_count"),
        F.sum("timed").alias("timed_count"),
    )
    percentiles = (
        _narrow_to_percentiles(
            join_on(manager_lots, totals, _MANAGER), histogram, page_size
        )
        .groupBy(*_MANAGER)
        .agg(
            *(
                percentile(
                    when(col("fraction") == fraction, col("days")),
                    fraction,
                    col("count"),
                ).alias(name)
                for name, fraction in PERCENTILES.items()
            )
        )
    )
    return totals.join(percentiles, _MANAGER, "left")
