"""Select a canonical product name for each stock code from its noisy descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from ledgermart.cleaning.classify import is_line_type
from ledgermart.cleaning.normalize import with_clean_description
from ledgermart.functions.dates import invoice_day
from ledgermart.functions.text import squeeze_upper
from ledgermart.operators.packed_totals import aggregate_packed_totals
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.operators.skew import lookup, lookup_sparse
from ledgermart.operators.staging import stage
from ledgermart.rules import DEFAULT_RULES, Rules
from ledgermart.schema import ROW_ID, TRADE_TYPES, UNKNOWN_PRODUCT

CODE = "stock_code_norm"
NAME = "product_name_canonical"

# Columns that `build_product_profiles` reads from settled lines.
PROFILE_INPUT_COLUMNS = (CODE, "description", "invoice_date", "line_type")

# Aggregate function for each column when merging votes or partial vote totals.
_MERGE_AGGREGATIONS = {
    "line_count": "sum",
    "trade_line_count": "sum",
    "first_seen_date": "min",
    "last_seen_date": "max",
}

# About 100 MB per task in the worst case, where every description is distinct.
_VOTES_PER_TASK = 1_000_000


def build_product_profiles(
    settled_lines: DataFrame, rules: Rules = DEFAULT_RULES, summing: Sequence[str] = ()
) -> DataFrame:
    """Return one row per stock code, including null, with its activity and canonical name.

    `summing` lists additional columns to sum per code in the same pass.
    """
    return select_canonical_names(
        aggregate_votes(to_description_votes(settled_lines, summing=summing), summing),
        rules,
        summing,
    )


def stage_product_profiles(
    settled_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame | None]:
    """Stage product profiles and name corrections for staged lines, aggregating votes once."""
    vote_totals = stage(
        _aggregate_staged_votes(to_description_votes(settled_lines)), compact=True
    )
    products = stage(select_canonical_names(vote_totals, rules), compact=True)
    return products, find_name_corrections(vote_totals, products)


def get_product_names(
    settled_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each stock code and its canonical name."""
    return build_product_profiles(settled_lines, rules).select(CODE, NAME)


def to_description_votes(
    settled_lines: DataFrame, weight: int = 1, summing: Sequence[str] = ()
) -> DataFrame:
    """Convert each line to a vote for its description. A weight of -1 retracts an earlier vote."""
    return settled_lines.select(
        CODE,
        "description",
        lit(weight).cast("bigint").alias("line_count"),
        (is_line_type(*TRADE_TYPES).cast("bigint") * weight).alias("trade_line_count"),
        invoice_day().alias("first_seen_date"),
        invoice_day().alias("last_seen_date"),
        *((col(name) * weight).alias(name) for name in summing),
    )


def aggregate_votes(votes: DataFrame, summing: Sequence[str] = ()) -> DataFrame:
    """Aggregate votes, or existing vote totals, by stock code and raw description."""
    return votes.groupBy(CODE, "description").agg(*_merge_aggregates(summing))


def select_canonical_names(
    vote_totals: DataFrame, rules: Rules = DEFAULT_RULES, summing: Sequence[str] = ()
) -> DataFrame:
    """Select each code's most frequent description from the output of `aggregate_votes`.

    Placeholders are excluded. Votes from sales and returns take precedence (`name_source` is
    "trade"); without any, all lines count ("fallback"). Ties go to the description that sorts
    first. If the code is null or has no eligible votes, the name is unknown ("none").
    """
    no_trades = col("trade_line_count") == 0
    votes = when(no_trades, col("line_count")).otherwise(col("trade_line_count"))
    sort_key = struct(
        no_trades.alias("untraded"), (-votes).alias("behind"), "description_norm"
    )
    is_eligible = col(CODE).isNotNull() & ~col("is_description_placeholder")
    best = F.min(when(is_eligible, sort_key))
    source = (
        when(best.isNull(), "none")
        .when(best["untraded"], "fallback")
        .otherwise("trade")
    )
    return (
        _aggregate_by_clean_description(vote_totals, rules, summing)
        .groupBy(CODE)
        .agg(
            coalesce(best["description_norm"], lit(UNKNOWN_PRODUCT)).alias(NAME),
            source.alias("name_source"),
            coalesce(-best["behind"], lit(0)).alias("vote_count"),
            count("description_norm").alias("description_variant_count"),
            *_merge_aggregates(summing),
        )
        .withColumnRenamed("line_count", "source_row_count")
    )


def get_noncanonical_descriptions(
    settled_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each code's non-canonical descriptions, with line counts and first/last seen dates."""
    vote_totals = stage(aggregate_votes(to_description_votes(settled_lines)))
    names = select_canonical_names(vote_totals, rules).select(CODE, NAME)
    variants = _aggregate_by_clean_description(vote_totals, rules).where(
        col(CODE).isNotNull()
    )
    joined = lookup(
        variants, names, [CODE], spread_by="description_norm", probe=vote_totals
    )
    return joined.where(col("description_norm") != col(NAME))


def with_product_names(
    lines: DataFrame, products: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Join canonical names to the lines by stock code, without dropping or duplicating rows."""
    joined = lookup(
        lines, products.select(CODE, NAME), [CODE], spread_by=ROW_ID, probe=probe
    )
    return joined.fillna({NAME: UNKNOWN_PRODUCT})


def find_name_corrections(
    description_counts: DataFrame, products: DataFrame
) -> DataFrame | None:
    """Find and stage the raw descriptions that do not normalize to their code's canonical name.

    Takes line counts such as those from `aggregate_votes`. Each result row has the code,
    description hash, canonical name and line count. Returns None if the names can be broadcast.
    """
    names = products.select(CODE, NAME)
    if fits_broadcast(names):
        return None
    line_counts = description_counts.select(CODE, "description", "line_count")
    joined = lookup(line_counts, names, [CODE], spread_by="description")
    is_mismatch = col(NAME).isNull() | ~col(NAME).eqNullSafe(
        squeeze_upper("description")
    )
    mismatches = joined.where(is_mismatch).fillna({NAME: UNKNOWN_PRODUCT})
    # Descriptions of one code with colliding hashes share a name and must collapse to one row.
    grouped = mismatches.groupBy(CODE, _spelling().alias("_spelling"), NAME)
    return stage(grouped.agg(F.sum("line_count").alias("line_count")), compact=True)


def apply_canonical_names(
    lines: DataFrame, products: DataFrame, misnamed: DataFrame | None = None
) -> DataFrame:
    """Add names like `with_product_names`, with less shuffling. `lines` must be cheap to rescan.

    A line whose normalized description is already canonical needs no join, so if the names are too
    large to broadcast, only the corrections are looked up. Pass the result of
    `find_name_corrections` as `misnamed` if it is already available.
    """
    names = products.select(CODE, NAME)
    if fits_broadcast(names):
        return with_product_names(lines, products)
    if misnamed is None:
        line_counts = lines.groupBy(CODE, "description").agg(
            count("*").alias("line_count")
        )
        misnamed = find_name_corrections(stage(line_counts, compact=True), products)
    hashed = lines.withColumn("_spelling", _spelling())
    join_keys = ["_spelling", CODE]
    joined = lookup_sparse(
        hashed, misnamed, join_keys, uses="line_count", spread_by=ROW_ID
    )
    return joined.withColumn(NAME, coalesce(NAME, squeeze_upper("description"))).drop(
        "_spelling"
    )


def _aggregate_staged_votes(votes: DataFrame) -> DataFrame:
    """Aggregate votes, packing the descriptions of large inputs for the shuffle.

    Each task reads a wider input range and therefore sees more descriptions.
    """
    if fits_broadcast(votes):
        return aggregate_votes(votes)
    return aggregate_packed_totals(
        votes, [CODE, "description"], _MERGE_AGGREGATIONS, _VOTES_PER_TASK
    )


def _spelling() -> Column:
    return xxhash64(CODE, "description")


def _aggregate_by_clean_description(
    vote_totals: DataFrame, rules: Rules, summing: Sequence[str] = ()
) -> DataFrame:
    """Roll up vote totals by normalized description. Far cheaper than normalizing every line."""
    return (
        with_clean_description(vote_totals, rules)
        .groupBy(CODE, "description_norm", "is_description_placeholder")
        .agg(*_merge_aggregates(summing))
    )


def _merge_aggregates(summing: Sequence[str]) -> list[Column]:
    """Build the aggregates that merge votes or vote totals, preserving column names."""
    return [
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "trade_line_count", *summing)
        ),
        F.min("first_seen_date").alias("first_seen_date"),
        F.max("last_seen_date").alias("last_seen_date"),
    ]
