"""Peer group anomaly detection for listings that pass rule-based validation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.identifiers import isin_problem, sedol_problem, shape
from indexwarden.functions.logic import all_of
from indexwarden.master import catalog
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.attributes import Attribute, filter_by_attributes
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import lookup
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize

_SECURITY_ATTRIBUTES = (catalog.ISIN, catalog.COUNTRY)
_LISTING_ATTRIBUTES = (
    catalog.STOCK_EXCHANGE_ID,
    catalog.CURRENCY,
    catalog.RIC,
    catalog.SEDOL,
    catalog.EXCHANGE_TICKER,
)


def rank_unusual_listings(
    tables: Tables, as_of: date, min_surprise: float = 3.0
) -> DataFrame:
    """Rank the valid listings on `as_of` by descending anomaly score.

    A valid listing has one value per attribute and an ISIN and SEDOL with correct check digits.
    Feature values are counted within a peer group, e.g. currency among listings on one exchange.
    Surprise measures, in bits, how much rarer a value is than the average peer's, so uniformly
    distributed features score zero. `score` is the sum over all features. `trait`, `peers`, `found`
    and `usual` describe the top feature, and `suspicious` is true if it reaches `min_surprise`.
    """
    enriched = tables.listings
    for attributes in (_LISTING_ATTRIBUTES, _SECURITY_ATTRIBUTES):
        values = _get_single_valued_entities(tables, as_of, attributes)
        enriched = lookup(enriched, values, [attributes[0].key], "inner")
    valid_listings = enriched.where(
        isin_problem(F.col("isin")).isNull() & sedol_problem(F.col("sedol")).isNull()
    )
    features = materialize(
        valid_listings.select(
            "listing_id", "security_id", F.inline(_listing_features())
        ),
        "traits",
    )
    scored = features.join(
        _compute_surprise_scores(features), ["trait", "peers", "found"]
    )
    top_features = get_latest_per_key(
        scored,
        ["listing_id", "security_id"],
        ["surprise", "trait", "peers", "found", "usual"],
        F.round(F.sum("surprise"), 6).alias("score"),
    )
    is_suspicious = (F.col("surprise") >= min_surprise).alias("suspicious")
    return top_features.select(
        "listing_id",
        "security_id",
        "score",
        is_suspicious,
        "trait",
        "peers",
        "found",
        "usual",
    ).orderBy(F.desc("score"), "listing_id")


def _get_single_valued_entities(
    tables: Tables, as_of: date, attributes: tuple[Attribute, ...]
) -> DataFrame:
    """Pivot the attributes into columns, keeping entities with exactly one value for each."""
    values = {a.column: F.when(a.matches(), F.col(a.stored_in)) for a in attributes}
    return (
        filter_by_attributes(get_master_snapshot(tables, as_of), attributes)
        .groupBy(F.col("entity_id").alias(attributes[0].key))
        .agg(
            all_of(F.min(value) == F.max(value) for value in values.values()).alias(
                "is_clear"
            ),
            *[F.min(value).alias(name) for name, value in values.items()],
        )
        .where("is_clear")
        .drop("is_clear")
    )


def _listing_features() -> Column:
    exchange_group = F.format_string("exchange %d", "stock_exchange_id")
    country_group = F.format_string("country %s", "country")
    global_group = F.lit("all listings")
    features = {
        "currency": (exchange_group, F.col("currency")),
        "country": (exchange_group, F.col("country")),
        "ric_suffix": (exchange_group, F.regexp_extract("ric", r"\.([^.]*)\z", 1)),
        "isin_prefix": (country_group, F.col("isin").substr(1, 2)),
        "ric_shape": (global_group, shape(F.col("ric"))),
        "ticker_shape": (global_group, shape(F.col("exchange_ticker"))),
    }
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("trait"),
                peer_group.alias("peers"),
                value.alias("found"),
            )
            for name, (peer_group, value) in features.items()
        ]
    )


def _compute_surprise_scores(features: DataFrame) -> DataFrame:
    value_count = F.col("count").cast("double")
    counts = features.groupBy("trait", "peers", "found").count()
    peer_stats = counts.groupBy("trait", "peers").agg(
        (F.sum(value_count * value_count) / F.sum(value_count)).alias(
            "n_alike_on_average"
        ),
        F.max(F.struct("count", "found"))["found"].alias("usual"),
    )
    surprise = F.greatest(F.log2(F.col("n_alike_on_average") / value_count), F.lit(0.0))
    return lookup(counts, peer_stats, ["trait", "peers"], "inner").select(
        "trait", "peers", "found", "usual", surprise.alias("surprise")
    )
