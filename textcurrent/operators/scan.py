"""Ordered scans within a group (a topic partition, an export file) that stay parallel when
one group holds a large share of all rows.

Rows are cut into chunks of ``chunk_size`` consecutive order values. Window functions run
per (group, chunk), so no task sorts more than one chunk; a small per-chunk summary is then
scanned per group and joined back as the carry-in of each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

DEFAULT_CHUNK = 1 << 20


def _chunk(order: str, chunk_size: int) -> Column:
    return F.floor(F.col(order) / F.lit(chunk_size)).cast("long")


def previous_value(df: DataFrame, group: list[str], order: str, value: str, out: str,
                   chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within ``group`` (or NULL)."""
    d = df.withColumn("_chunk", _chunk(order, chunk_size))
    w = Window.partitionBy(*group, "_chunk").orderBy(order)
    local = d.withColumn("_lag_local", F.lag(value).over(w))
    last_per_chunk = d.groupBy(*group, "_chunk").agg(
        F.max(F.struct(F.col(order).alias("_o"), F.col(value).alias("_v"))).alias("_last"))
    wc = Window.partitionBy(*group).orderBy("_chunk")
    carry = last_per_chunk.select(*group, "_chunk",
                                  F.lag(F.col("_last._v")).over(wc).alias("_carry"))
    return (local.join(carry, [*group, "_chunk"], "left")
            .withColumn(out, F.coalesce(F.col("_lag_local"), F.col("_carry")))
            .drop("_chunk", "_lag_local", "_carry"))


def running_max_before(df: DataFrame, group: list[str], order: str, value: str, out: str,
                       chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before in ``order``."""
    d = df.withColumn("_chunk", _chunk(order, chunk_size))
    w = (Window.partitionBy(*group, "_chunk").orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    local = d.withColumn("_local", F.max(value).over(w))
    chunk_max = d.groupBy(*group, "_chunk").agg(F.max(value).alias("_cmax"))
    wc = (Window.partitionBy(*group).orderBy("_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = chunk_max.select(*group, "_chunk", F.max("_cmax").over(wc).alias("_carry"))
    return (local.join(carry, [*group, "_chunk"], "left")
            .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
            .drop("_chunk", "_local", "_carry"))


def position_in_group(df: DataFrame, group: list[str], order: str, out: str,
                      total: str | None = None, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` within ``group``, and
    optionally ``total``: the number of rows of the group."""
    d = df.withColumn("_chunk", _chunk(order, chunk_size))
    w = Window.partitionBy(*group, "_chunk").orderBy(order)
    local = d.withColumn("_local", F.row_number().over(w) - 1)
    counts = d.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    wc = (Window.partitionBy(*group).orderBy("_chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = counts.select(*group, "_chunk",
                          F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_carry"),
                          F.sum("_n").over(Window.partitionBy(*group)).alias("_total"))
    out_df = (local.join(carry, [*group, "_chunk"], "left")
              .withColumn(out, (F.col("_local") + F.col("_carry")).cast("long")))
    if total:
        out_df = out_df.withColumn(total, F.col("_total").cast("long"))
    return out_df.drop("_chunk", "_local", "_carry", "_total")


def _toggle_scan(df: DataFrame, partition: list[str], order: str, reset: str, const: str,
                 toggle: str, carry: Column | None) -> Column:
    """State before each row of a chain of steps, each either a reset to ``const`` or a
    ``toggle`` (flip) or neither; ``carry`` is the state entering the window partition."""
    w_incl = Window.partitionBy(*partition).orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*partition).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    flips_incl = F.sum(F.col(toggle).cast("int")).over(w_incl)
    flips_before = flips_incl - F.col(toggle).cast("int")
    last_c = F.last(F.when(F.col(reset), F.col(const)), ignorenulls=True).over(w_excl)
    last_flips = F.last(F.when(F.col(reset), flips_incl), ignorenulls=True).over(w_excl)
    after_reset = (last_c.cast("int") + flips_before - last_flips) % 2 == 1
    from_carry = (carry.cast("int") + flips_before) % 2 == 1
    return F.when(last_c.isNotNull(), after_reset).otherwise(from_carry)


def state_before(df: DataFrame, group: list[str], order: str, reset: str, const: str,
                 toggle: str, out: str, initial: bool = False,
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: a boolean state carried through the rows of each group in ``order``.

    Each row either resets the state to its ``const`` (when ``reset``), flips it (when
    ``toggle``) or leaves it; ``out`` is the state before the row, ``initial`` at the start.
    Chunks are scanned in parallel; each chunk's net effect (a reset value or a flip
    parity) is then scanned per group to give every chunk its entering state.
    """
    d = df.withColumn("_chunk", _chunk(order, chunk_size))
    summary = d.groupBy(*group, "_chunk").agg(
        F.max(F.when(F.col(reset), F.struct(F.col(order).alias("_o"),
                                            F.col(const).alias("_c")))).alias("_last"),
        F.collect_list(F.when(F.col(toggle), F.col(order))).alias("_flips"))
    summary = summary.select(
        *group, "_chunk",
        F.col("_last").isNotNull().alias("_creset"),
        # Net effect of the chunk: the last reset value, flipped by later toggles.
        ((F.col("_last._c").cast("int")
          + F.size(F.filter("_flips", lambda o: o > F.col("_last._o")))) % 2 == 1).alias("_cconst"),
        (F.size("_flips") % 2 == 1).alias("_ctoggle"))
    carry = summary.select(*group, "_chunk", _toggle_scan(
        summary, group, "_chunk", "_creset", "_cconst", "_ctoggle", F.lit(initial))
        .alias("_carry"))
    joined = d.join(carry, [*group, "_chunk"], "left")
    return (joined.withColumn(out, _toggle_scan(joined, [*group, "_chunk"], order, reset, const,
                                                toggle, F.col("_carry")))
            .drop("_chunk", "_carry"))
