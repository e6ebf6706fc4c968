"""Mix sources to target weights with hash-threshold sampling, using only Spark SQL.

Each document has a deterministic sampling hash (`draw`). A source reaches its target through full passes over its data
plus one extra copy of the documents whose hash is below a threshold. A histogram of word counts by hash prefix locates
the bucket where the budget is exhausted, and only that bucket is refined by the next bits, so the corpus is never
sorted. If the cutoff falls among duplicate rows, which share a hash, only those are numbered and partially selected.

All budgets use the same hashes, so the mixes are nested: a smaller mix is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from pressvault.llm.tables import (
    repartition_small_input,
    materialize_with_cleanup,
    join_lookup_table,
    row_key_columns,
    unpack_row_struct,
    working_tables,
    pack_row_struct,
)
from pressvault.operators.frames import aggregate, union_all
from pressvault.operators.ranking import with_row_numbers
from pressvault.scratch import Materializer

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 12


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), *row_key_columns()), 64 - _SAMPLING_HASH_BITS
    ).alias("draw")


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that sets each document's repeat count for one budget. `quotas` has one row per source.

    On top of its full `passes`, a source contributes the rows with a hash below `threshold` and `n_tied` rows at it.
    """

    wrapped: DataFrame
    sized: DataFrame
    quotas: DataFrame
    keep: Materializer

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, source-level `source_size` and `target`, `taken`, `repeats` and `source`."""
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * repeats AS taken",
            "repeats",
            "origin.source",
        ]
        return self._with_repeats(self.sized).selectExpr(*columns)

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted unchanged `repeats` times."""
        return unpack_row_struct(
            self._with_repeats(self.wrapped).selectExpr(
                "row", "explode(array_repeat(0, int(repeats)))"
            )
        )

    def _with_repeats(self, df: DataFrame) -> DataFrame:
        joined = join_lookup_table(df, self.quotas, ["origin"], ["draw"])
        with_repeats = joined.selectExpr(
            "*", "passes + int(draw < threshold) AS repeats"
        )
        if self.quotas.where("n_tied > 0").isEmpty():
            return with_repeats
        is_tied = expr("draw = threshold AND n_tied > 0")
        # The content hash makes tie-breaking deterministic. The copy ID only spreads identical rows across tasks.
        content_hash = xxhash64(to_json(struct(*df.columns)))
        tied = joined.where(is_tied).withColumns(
            {"content": content_hash, "copy": monotonically_increasing_id()}
        )
        numbered = with_row_numbers(
            self.keep(tied), "origin", ["size", "content", "copy"], self.keep
        )
        resolved_ties = numbered.selectExpr(
            *joined.columns, "passes + int(place <= n_tied) AS repeats"
        )
        return with_repeats.where(~is_tied).union(resolved_ties)


class SourceMixer:
    """Plan any number of mixes for a corpus with a `source` column, computing its sizes only once.

    `size` defaults to the document's word count, and a null size counts as 0. A null source is treated as a separate
    source, and IDs may be null. Rows with the same ID and text are not deduplicated; they share a sampling hash, so
    they are selected together unless the cutoff falls among them. Long texts are never truncated. All other columns
    pass through unchanged, regardless of name. Empty input produces empty mixes.
    """

    def __init__(
        self,
        docs: DataFrame,
        size: Column | None = None,
        seed: int = 0,
        keep: Materializer = materialize_with_cleanup,
    ):
        size = regexp_count("text", lit(_WORD_PATTERN)) if size is None else size
        columns = [
            _source_join_key(),
            coalesce(size, lit(0)).cast("long").alias("size"),
            _sampling_hash(seed),
        ]
        self._wrapped = pack_row_struct(docs, *columns)
        self._keep = keep
        self._sized = keep(repartition_small_input(docs).select("doc_id", *columns))
        self._sources = keep(
            aggregate(
                self._sized.groupBy("origin"),
                source_size="sum(size)",
                n_rows="count(*)",
            )
        )

    def weights_in_turn(self, weight_cycle: Sequence[float]) -> DataFrame:
        """Assign `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
        source_names = self._sources.selectExpr("origin.source", "0 AS corpus")
        numbered = with_row_numbers(
            source_names, "corpus", [asc_nulls_last("source")], self._keep
        )
        weight = lit([float(value) for value in weight_cycle])[
            ((col("place") - 1) % len(weight_cycle)).cast("int")
        ]
        return numbered.select("source", weight.alias("weight"))

    def plan(
        self, weights: DataFrame, budget_ratios: Sequence[float], max_repeats: int = 2
    ) -> list[MixPlan]:
        """Return one plan per entry in `budget_ratios`, each a budget expressed as a multiple of the corpus size.

        A budget is allocated in proportion to each source's `weight` in `weights`; unlisted sources get nothing. Targets
        are capped at `max_repeats` times the source size, and the excess is redistributed to the other sources. A
        source's sampled size is within half the threshold document of its target, provided duplicates have equal sizes.
        """
        if min(budget_ratios, default=-1) < 0 or max_repeats < 1:
            raise ValueError(
                "Give one or more shares, none negative, and allow at least one repeat."
            )
        with working_tables(self._sized.sparkSession) as materialize_temp:
            source_weights = aggregate(
                weights.groupBy(_source_join_key()), weight="double(sum(weight))"
            )
            weighted = self._sources.join(source_weights, "origin", "left").withColumn(
                "weight", greatest("weight", lit(0))
            )
            sources = materialize_temp(
                weighted.withColumn("cap", col("source_size") * max_repeats)
            )
            allocations = [
                _allocate_targets(sources, ratio).withColumn("budget", lit(i))
                for i, ratio in enumerate(budget_ratios)
            ]
            targets = union_all(allocations).selectExpr(
                "*", "nvl(floor(try_divide(target, source_size)), 0) AS passes"
            )
            quotas = targets.join(
                self._thresholds(targets, materialize_temp),
                ["origin", "budget"],
                "left",
            )
            columns = [
                "origin",
                "budget",
                "n_rows",
                "source_size",
                "target",
                "passes",
                "threshold",
                "n_tied",
            ]
            quotas = self._keep(
                quotas.select(*columns).fillna(0, ["threshold", "n_tied"])
            )
        return [
            MixPlan(
                self._wrapped, self._sized, quotas.where(f"budget = {i}"), self._keep
            )
            for i in range(len(budget_ratios))
        ]

    def _thresholds(
        self, targets: DataFrame, materialize_temp: Materializer
    ) -> DataFrame:
        """Refine the `bucket` where each remaining budget (`needs`) is exhausted until it contains a single hash value."""
        remaining_expr = "target - passes * source_size AS needs"
        boundaries = targets.selectExpr(
            "origin", "budget", "0L AS bucket", "n_rows", remaining_expr
        ).where("needs > 0")
        thresholds = []
        for shift in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
            bucketed = self._sized.selectExpr(
                "origin", f"draw >> {shift} AS bucket", "draw", "size"
            )
            boundary_buckets = boundaries.select(
                "origin", "bucket", "n_rows"
            ).distinct()
            boundary_rows = join_lookup_table(
                bucketed, boundary_buckets, ["origin", "bucket"], ["draw"]
            )
            sub_buckets = boundary_rows.groupBy(
                "origin",
                "bucket",
                shiftright("draw", shift - _BUCKET_BITS).alias("finer"),
            )
            histogram = aggregate(
                sub_buckets,
                size="sum(size)",
                low="min(draw)",
                high="max(draw)",
                n_rows="count(*)",
            )
            prefix_sum_expr = "sum(size) OVER (PARTITION BY origin, bucket ORDER BY finer) - size AS before"
            cumulative = histogram.selectExpr("*", prefix_sum_expr).join(
                boundaries.drop("n_rows"), ["origin", "bucket"]
            )
            cumulative = cumulative.withColumn(
                "needs", expr("needs - before")
            ).withColumn("bucket", col("finer"))
            cutoff_buckets = materialize_temp(
                cumulative.where("0 < needs AND needs <= size")
            )

            resolved = cutoff_buckets.where("low = high").withColumn(
                "copies", expr("floor(needs * n_rows / size + 0.5D)")
            )
            threshold_exprs = [
                "low + copies DIV n_rows AS threshold",
                "copies % n_rows AS n_tied",
            ]
            thresholds.append(resolved.selectExpr("origin", "budget", *threshold_exprs))
            boundaries = cutoff_buckets.where("low < high").select(*boundaries.columns)
            if boundaries.isEmpty():
                break
        return union_all(thresholds)


def _allocate_targets(sources: DataFrame, budget_ratio: float) -> DataFrame:
    """Add each source's `target` by water-filling: raise the size per unit weight until no more sources hit their `cap`."""
    level = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * level
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_size, capped_size, uncapped_weight = (
            value or 0 for value in sources.agg(*sums).first()
        )
        next_level = (
            (budget_ratio * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least("cap", col("weight") * level))
        level = next_level
