"""Cleaning and de-duplication of raw order lines.

All steps are narrow projections except the de-duplications, which are
written so that a hot key or a large group of copies is reduced before
it is shuffled instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_mart.functions import divide_or_null, title_case
from retail_mart.schema import (
    CATEGORY_COLUMNS,
    DUPLICATE_KEY,
    POSTAL_CODE_SENTINEL,
    STAGING_COLUMNS,
    TRIMMED_COLUMNS,
)


def trim_text(df: DataFrame, cols: Sequence[str] = TRIMMED_COLUMNS) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from ``cols``.

    Ids, names and the address text are trimmed; ``order_id``, ``segment``,
    ``region``, ``ship_mode`` and the categories are left alone.
    """
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def fill_postal_code(df: DataFrame, default: int = POSTAL_CODE_SENTINEL) -> DataFrame:
    """Replace a NULL postal code with a sentinel (99999)."""
    return df.withColumn("postal_code", F.coalesce(F.col("postal_code"), F.lit(default)))


def standardize_categories(df: DataFrame, cols: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Trim and title-case category text so case and padding variants agree."""
    return df.withColumns({c: title_case(F.col(c)) for c in cols})


def category_variants(df: DataFrame) -> DataFrame:
    """Every distinct raw (category, sub_category) pair with its standard form."""
    pairs = df.select(F.col("category").alias("raw_category"), F.col("sub_category").alias("raw_sub_category")).distinct()
    return pairs.select(
        "raw_category",
        "raw_sub_category",
        title_case(F.col("raw_category")).alias("category"),
        title_case(F.col("raw_sub_category")).alias("sub_category"),
    )


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def dedup_keep_lowest(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, id_col: str = "row_id") -> DataFrame:
    """Drop a row when another row with equal, non-NULL ``keys`` has a lower id.

    Rows with a NULL key column or id always stay, and rows tied at the
    lowest id of their key all stay. Rows with a NULL key bypass the
    duplicate check entirely (so they never gather in one join partition);
    for the others the lowest id per key is a partial aggregate (combined
    map-side), joined back on the key, and adaptive execution splits the
    join if one key is hot.
    """
    keys = list(keys)
    complete = _all_not_null(keys)
    keyed = df.where(complete)
    lowest = keyed.where(F.col(id_col).isNotNull()).groupBy(*keys).agg(F.min(id_col).alias("__lowest_id"))
    joined = keyed.join(lowest, on=keys, how="left")
    keep = F.col("__lowest_id").isNull() | F.col(id_col).isNull() | (F.col(id_col) <= F.col("__lowest_id"))
    return joined.where(keep).select(*df.columns).unionByName(df.where(~complete))


def count_duplicates(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY) -> DataFrame:
    """Rows beyond the first in each key group (NULLs compare equal), and all rows."""
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_count"),
        F.sum("n").cast("bigint").alias("n_rows"),
    ).select(
        F.coalesce("duplicate_count", F.lit(0).cast("bigint")).alias("duplicate_count"),
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
    )


def _pick(df: DataFrame, keys: Sequence[str], id_col: str, highest: bool) -> DataFrame:
    """One whole row per key group, chosen by ``id_col`` with a grouped
    ``min_by``/``max_by`` (partially aggregated, so hot groups shrink before
    the shuffle). NULL ids rank above all others."""
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(F.col(id_col).isNull().alias("n"), F.col(id_col).alias("v"))
    pick = F.max_by if highest else F.min_by
    row = F.struct(*[F.col(c) for c in others])
    out = df.groupBy(*keys).agg(pick(row, rank).alias("__row"))
    return out.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def drop_duplicates_first(df: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, id_col: str = "row_id") -> DataFrame:
    """Keep the row with the lowest id of each key group; NULLs compare equal."""
    return _pick(df, keys, id_col, highest=False)


def latest_per_key(df: DataFrame, key: str | Sequence[str], id_col: str = "row_id") -> DataFrame:
    """The whole row with the highest id per key, whatever its dates.

    A NULL key forms one group, and a NULL id ranks above every other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return _pick(df, keys, id_col, highest=True)


def distinct_dimension(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of a dimension's columns (NULLs compare equal)."""
    return df.select(*cols).distinct()


def add_shipping_days(df: DataFrame) -> DataFrame:
    """Whole days from order to shipment; negatives kept, NULL if a date is."""
    return df.withColumn("shipping_days", F.datediff("ship_date", "order_date"))


def add_profit_margin(df: DataFrame) -> DataFrame:
    """The line's own profit / sales as a double fraction; NULL when sales is 0."""
    return df.withColumn("profit_margin", divide_or_null(F.col("profit"), F.col("sales")))


ALONE = "__alone"


def duplicate_groups(staging: DataFrame) -> DataFrame:
    """Staging lines with the ids trimmed, and the column :data:`ALONE`: the
    whole raw line where a value of the duplicate key or the row id is NULL,
    else NULL. Such a line is a duplicate of its exact copies only."""
    keyed = _all_not_null([*DUPLICATE_KEY, "row_id"])
    lines = staging.select(*STAGING_COLUMNS, F.when(~keyed, F.struct(*STAGING_COLUMNS)).alias(ALONE))
    return trim_text(lines, [c for c in DUPLICATE_KEY if c in TRIMMED_COLUMNS])


def clean_values(lines: DataFrame) -> DataFrame:
    """Trimmed text, filled postal codes and standard categories; one row each."""
    return standardize_categories(fill_postal_code(trim_text(lines)))


def drop_near_copies(lines: DataFrame, keys: Sequence[str] = DUPLICATE_KEY, id_col: str = "row_id") -> DataFrame:
    """Drop lines that repeat another line of their Arrow batch: exact copies, and
    lines with equal, non-NULL ``keys`` as one with a lower id.

    Copies further apart stay, so this only thins out a line repeated very often before
    lines meet by key. A task holds one batch at a time, whatever it reads.
    """
    keys = list(keys)

    def thin_out(batches):
        from functools import reduce

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            table = pa.Table.from_batches([batch])
            complete = reduce(pc.and_, [pc.is_valid(table[c]) for c in [*keys, id_col]]).to_numpy()
            at = np.flatnonzero(complete)
            groups = table.select([*keys, id_col]).take(at).append_column("at", pa.array(at)).group_by(keys).aggregate([("at", "list"), (id_col, "min")])
            of_group = groups["at_list"].combine_chunks()
            at, group = of_group.flatten().to_numpy(), of_group.value_parent_indices().to_numpy()
            lowest = table[id_col].take(at).to_numpy() == groups[f"{id_col}_min"].to_numpy()[group]
            at, group = at[lowest], group[lowest]
            tied = np.bincount(group, minlength=len(groups))[group] > 1
            others = table.take(np.concatenate([at[tied], np.flatnonzero(~complete)]))
            yield from table.take(at[~tied]).to_batches()
            yield from others.group_by(others.column_names).aggregate([]).select(table.column_names).to_batches()

    return lines.mapInArrow(thin_out, lines.schema)


def clean_staging(staging: DataFrame) -> DataFrame:
    """Clean raw staging lines.

    Exact repeated rows count once; text is trimmed, missing postal
    codes are filled, categories standardized, and re-exported lines (equal
    order, customer, product and sales) are dropped in favour of the lowest
    row id. Cleaning cleaned lines changes nothing. Lines that share their row
    id are taken for copies of one line.

    The input is read once and shuffled once. Lines are thinned out batch by batch before
    the shuffle, so a line repeated a million times is sent a few hundred times, and
    grouped only after it, so no task sorts all that it reads. What
    doesn't decide about duplicates is cleaned afterwards, on the lines that stay.
    """
    others = [c for c in STAGING_COLUMNS if c not in DUPLICATE_KEY]  # the row id comes first and decides
    lines = duplicate_groups(drop_near_copies(staging.select(*STAGING_COLUMNS))).repartition(*DUPLICATE_KEY, ALONE)
    kept = lines.groupBy(*DUPLICATE_KEY, ALONE).agg(F.min(F.struct(*others)).alias("line"))
    return clean_values(kept.select(*DUPLICATE_KEY, "line.*").select(*STAGING_COLUMNS))
