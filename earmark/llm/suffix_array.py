"""A generalised suffix array over symbol sequences, built and queried with joins and windows.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993). A suffix's rank is the number of
suffixes that sort before it, as in Larsson and Sadakane (2007), so a resolved rank never changes
and fully sorted sequences can skip later iterations. Identical suffixes share a rank, so any
number of duplicates collapses into a single array entry.

A symbol that occurs only once cannot be part of a repeat. It is dropped and acts as a separator,
so only the runs of repeated symbols between separators (the ``stretch`` column) are sorted.

Window partitions cover one document, or a slice of about sqrt(n) of the n suffixes.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earmark.llm.documents import DOC_KEY_COLUMNS
from earmark.operators.joins import lookup, salted_join
from earmark.sources.scratch import Scratch

POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]


class SuffixArray:
    """Suffix array built from ``(doc, variant, start, symbol, depths)``, one row per symbol.

    ``start`` must be consecutive within a document. ``depths`` lists the minimum lengths at which
    :meth:`repeats` reports a repeat beginning with this symbol. Extra columns are passed through
    with their position to ``suffixes`` and to the repeats.

    * ``suffixes`` has each suffix's position, ``rank`` and ``length`` to the end of its run.
    * ``entries`` has one row per rank: the occurrence count (``copies``), the ``first`` position,
      and ``common``, the longest common prefix (LCP) length with the previous entry.
    """

    def __init__(self, symbols: DataFrame, scratch: Scratch):
        self._scratch = scratch
        self._extra = symbols.drop(*POSITION_COLUMNS, "symbol", "depths").columns
        self._slice_size = math.isqrt(symbols.count()) + 1
        self._levels = self._sort(symbols)
        resolved_dfs = (level.filter("NOT goes_on") for level in self._levels)
        columns = (*POSITION_COLUMNS, "length", "head", "depths", "rank", *self._extra)
        self.suffixes = scratch.stage(
            reduce(DataFrame.union, resolved_dfs).select(*columns)
        )
        self.entries = scratch.stage(
            self._with_common_prefixes(self._distinct_suffixes())
        )

    def repeats(self) -> DataFrame:
        """Return each repeat occurrence's position, ``length``, ``copies`` and ``first`` position.

        A repeat is an interval of the array in which every LCP is at least one of the ``depths``.
        Its length is the minimum LCP in the interval, so it is right-maximal. A repeat that is
        identical at several depths is returned once.
        """
        depth, lcp = F.col("depth"), F.col("common")
        members = self.entries.withColumn("depth", F.explode("depths")).filter(
            "length >= depth"
        )
        interval_start = F.when(lcp < depth, F.col("rank"))
        members = self._running(
            members, ["head", "depth"], "rank", F.max, interval_start
        )
        members = self._scratch.stage(
            members.withColumn(
                "interval", F.struct(depth, F.greatest("before", "within"))
            )
        )
        intervals = members.groupBy("interval").agg(
            F.min(F.when(lcp >= depth, lcp).otherwise(F.col("length"))).alias("length"),
            F.sum("copies").alias("copies"),
            F.min("first").alias("first"),
            F.min(F.array_min(F.filter("depths", lambda other: other > depth))).alias(
                "deeper"
            ),
        )
        intervals = intervals.filter(
            "copies > 1 AND (deeper IS NULL OR length < deeper)"
        )
        intervals = self._scratch.stage(intervals.drop("deeper"))
        repeats_by_rank = lookup(
            members.select("rank", "interval"), intervals, "interval", "rank"
        )
        positions = self.suffixes.select(*POSITION_COLUMNS, "rank", *self._extra)
        return lookup(
            positions, self._scratch.stage(repeats_by_rank), "rank", "doc"
        ).drop("rank", "interval")

    def _sort(self, symbols: DataFrame) -> list[DataFrame]:
        """Run prefix doubling. Level k holds the runs still unresolved, ranked by 2**k symbols."""
        levels = [self._level(self._ranked_by_symbol(symbols), width=1)]
        while not levels[-1].filter("is_open").isEmpty():
            width = 2 ** len(levels)
            levels.append(self._level(self._refined(levels[-1], width), width))
        return levels

    def _ranked_by_symbol(self, symbols: DataFrame) -> DataFrame:
        counts = self._scratch.stage(
            symbols.groupBy("symbol").count().filter("count > 1")
        )
        slice_id = F.pmod(F.xxhash64("symbol"), F.lit(self._slice_size))
        counts = self._running(counts, [], "symbol", F.sum, F.col("count"), slice_id)
        ranks = self._scratch.stage(
            counts.select("symbol", _rows_before().alias("rank"))
        )
        doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start")
        run_end = F.max("start").over(Window.partitionBy(*DOC_KEY_COLUMNS, "stretch"))
        return (
            lookup(symbols, ranks, "symbol", "doc")
            .withColumn("stretch", F.col("start") - F.row_number().over(doc_window))
            .withColumn("length", run_end - F.col("start") + 1)
            .withColumns({"head": F.col("rank"), "is_open": F.lit(True)})
        )

    def _level(self, ranked: DataFrame, width: int) -> DataFrame:
        """Pair each suffix's rank with the rank ``width`` positions ahead, or -1 past the end."""
        run_window = Window.partitionBy(*DOC_KEY_COLUMNS, "stretch")
        lead_rank = (
            F.lead("rank", width, -1).over(run_window.orderBy("start")).alias("ahead")
        )
        rank_pair = F.struct("rank", lead_rank).alias("pair")
        needs_refinement = F.max("is_open").over(run_window).alias("goes_on")
        columns = (
            *POSITION_COLUMNS,
            "stretch",
            "length",
            "head",
            "depths",
            "rank",
            "is_open",
        )
        return self._scratch.stage(
            ranked.select(*columns, *self._extra, rank_pair, needs_refinement)
        )

    def _refined(self, level: DataFrame, width: int) -> DataFrame:
        """Break rank ties using the ``ahead`` rank, ordering suffixes by ``width`` symbols."""
        counts = level.filter("is_open").groupBy("pair.rank", "pair.ahead").count()
        counts = self._running(counts, ["rank"], "ahead", F.sum, F.col("count"))
        rank_pair = F.struct("rank", "ahead").alias("pair")
        rank_offsets = self._scratch.stage(
            counts.select(rank_pair, _rows_before().alias("shift"), "count")
        )
        is_unresolved = (F.col("count") > 1) & (F.col("length") >= width)
        return salted_join(
            level.filter("goes_on"), rank_offsets, "pair", "doc", "left"
        ).withColumns(
            {
                "rank": F.col("rank") + F.coalesce("shift", F.lit(0)),
                "is_open": is_unresolved.eqNullSafe(True),
            }
        )

    def _distinct_suffixes(self) -> DataFrame:
        entries = self.suffixes.groupBy("rank", "head", "depths").agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*POSITION_COLUMNS)).alias("first"),
            F.min("length").alias("length"),
        )
        return self._scratch.stage(entries)

    def _with_common_prefixes(self, entries: DataFrame) -> DataFrame:
        """Add each entry's LCP with the previous entry, computed by binary lifting.

        From the highest level down, the LCP grows by 2**k if the two ranks at level k match.
        """
        previous_entries = entries.select(
            (F.col("rank") + F.col("copies")).alias("rank"),
            "head",
            F.col("first").alias("neighbour"),
            F.col("length").alias("reach"),
        )
        pairs = self._scratch.stage(entries.join(previous_entries, ["rank", "head"]))
        (lcp_bound,) = pairs.agg(F.max(F.least("length", "reach"))).first()
        # Both suffixes begin with the same symbol, so their LCP is at least 1.
        pairs = pairs.select("rank", "first", "neighbour", F.lit(1).alias("common"))
        for k, level in reversed(
            list(enumerate(self._levels[: ((lcp_bound or 1) - 1).bit_length()]))
        ):
            ranks = level.filter("is_open").select(
                F.struct(*POSITION_COLUMNS).alias("place"), "rank"
            )
            for side in ("first", "neighbour"):
                position = F.col(side).withField(
                    "start", F.col(side)["start"] + F.col("common")
                )
                side_ranks = ranks.withColumnRenamed("rank", f"{side}_rank")
                pairs = pairs.withColumn("place", position).join(
                    side_ranks, "place", "left"
                )
            step = F.when(
                F.col("first_rank") == F.col("neighbour_rank"), 2**k
            ).otherwise(0)
            lcp = (F.col("common") + step).alias("common")
            pairs = pairs.select("rank", "first", "neighbour", lcp)
        return entries.join(pairs.select("rank", "common"), "rank", "left").fillna(
            0, "common"
        )

    def _running(
        self,
        df: DataFrame,
        group_columns: Sequence[str],
        order_column: str,
        agg_func: Callable[[Column | str], Column],
        value: Column,
        slice_id: Column | None = None,
    ) -> DataFrame:
        """Compute a running sum or maximum in two parts, so it scales to groups of any size.

        ``before`` aggregates the group's preceding slices, and ``within`` the current slice up to
        and including the row. By default, slices are ranges of ``order_column``, which must then
        be a rank.
        """
        if slice_id is None:
            slice_id = F.floor(F.col(order_column) / self._slice_size)
        df = df.withColumn("slice", slice_id)
        group_window = Window.partitionBy(*group_columns).orderBy("slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        slice_totals = df.groupBy(*group_columns, "slice").agg(
            agg_func(value).alias("total")
        )
        preceding_totals = slice_totals.select(
            *group_columns,
            "slice",
            agg_func("total").over(preceding_window).alias("before"),
        )
        within_slice = agg_func(value).over(
            Window.partitionBy(*group_columns, "slice").orderBy(order_column)
        )
        return df.withColumn("within", within_slice).join(
            preceding_totals, [*group_columns, "slice"]
        )


def _rows_before() -> Column:
    return F.coalesce("before", F.lit(0)) + F.col("within") - F.col("count")
