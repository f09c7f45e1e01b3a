"""Operators for reading an entity-attribute-value (EAV) master table with validity periods."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.logic import any_of, is_true
from indexwarden.functions.text import is_blank
from indexwarden.operators.frames import has_small_sources, get_shuffle_partitions
from indexwarden.operators.joins import join_spread, lookup, semi_join

# Maximum number of rows per entity and attribute to collect into an array.
MAX_COLLECTED_VALUES = 1000

# A row's combinations are generated in chunks of this size. A row with very many combinations is
# divided into about `_SPLITS_PER_TASK` splits per task.
_COMBINATIONS_PER_CHUNK = 4096
_SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class Attribute:
    """A mapping from an attribute in the master table to its output `column`."""

    entity_type: str
    name: str
    column: str
    stored_in: str = "string_value"
    source: int | None = None
    blank_is_missing: bool = False

    @property
    def key(self) -> str:
        """The join key column that identifies this attribute's entities in other tables."""
        return f"{self.entity_type}_id"

    def from_source(self, provider_query_id: int) -> "Attribute":
        """Return a copy of this attribute restricted to one source."""
        return replace(self, source=provider_query_id)

    def matches(self) -> Column:
        """Return a predicate that matches this attribute's master rows."""
        name_filter = f"entity_type = {self.entity_type!r} AND name = {self.name!r}"
        source_filter = (
            "" if self.source is None else f" AND provider_query_id = {self.source:d}"
        )
        return F.expr(name_filter + source_filter)

    def is_missing(self, value: Column) -> Column:
        """Return a predicate that matches nulls, and blanks if `blank_is_missing` is set."""
        return (
            value.isNull() | is_blank(value)
            if self.blank_is_missing
            else value.isNull()
        )

    def rows(self, master: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Select the key, value and any `extra_cols` from this attribute's master rows."""
        return master.where(self.matches()).select(
            F.col("entity_id").alias(self.key),
            F.col(self.stored_in).alias(self.column),
            *extra_cols,
        )

    def values(self, master: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Return deduplicated `rows` to avoid unnecessary fan-out in joins."""
        return self.rows(master, *extra_cols).distinct()


def filter_by_attributes(
    master: DataFrame, attributes: Sequence[Attribute]
) -> DataFrame:
    """Return the master rows that match any of the attributes."""
    return master.where(any_of(attribute.matches() for attribute in attributes))


def any_missing(attributes: Sequence[Attribute]) -> Column:
    """Return a predicate that matches `with_attributes` rows missing any of the attributes."""
    return any_of(
        attribute.is_missing(F.col(attribute.column)) for attribute in attributes
    )


def with_attributes(
    entities: DataFrame,
    master: DataFrame,
    attributes: Sequence[Attribute],
    count_as: str | None = None,
    only_with_faults: Mapping[Attribute, Column] | None = None,
) -> DataFrame:
    """Add one column per attribute to `entities`, which must contain the attributes' join keys.

    This is equivalent to left joining each attribute's distinct values: a missing attribute is
    null, and conflicting values (including null) produce one row per combination.
    `count_as` names an optional column with the number of output rows per input row.

    `only_with_faults` maps attributes to predicates that flag invalid master rows. If given, only
    input rows with one of those attributes missing or invalid are kept and then exploded.

    The requested entities take one aggregation and one join per entity type rather than per
    attribute. Unless the whole master is small, its rows are counted first, and any attribute that
    exceeds `MAX_COLLECTED_VALUES` rows for some entity is joined separately instead of collected.
    """
    if len({(attribute.key, attribute.name) for attribute in attributes}) < len(
        attributes
    ):
        raise ValueError("an attribute can be added only once per call")
    fault_predicates = only_with_faults or {}
    high_cardinality = (
        []
        if has_small_sources(master)
        else _find_high_cardinality_attributes(master, attributes)
    )

    wide = entities
    for key in dict.fromkeys(attribute.key for attribute in attributes):
        entity_attributes = [
            attribute for attribute in attributes if attribute.key == key
        ]
        rows = filter_by_attributes(master, entity_attributes).withColumnRenamed(
            "entity_id", key
        )
        value_sets = _collect_value_sets(
            semi_join(rows, entities, key),
            entity_attributes,
            high_cardinality,
            fault_predicates,
        )
        wide = lookup(wide, value_sets, [key])
    if fault_predicates:
        checked_keys = dict.fromkeys(attribute.key for attribute in fault_predicates)
        wide = wide.where(
            any_of(~is_true(F.col(f"_{key}_is_sound")) for key in checked_keys)
        )

    for attribute in high_cardinality:
        values = attribute.values(master)
        counts = values.groupBy(attribute.key).agg(
            F.count("*").alias(f"_{attribute.column}_n")
        )
        values = lookup(values, counts, [attribute.key]) if count_as else values
        wide = join_spread(wide, values, [attribute.key], "left")

    partition_cols = [
        *entities.columns,
        *[attribute.column for attribute in high_cardinality],
    ]
    wide = _explode_combinations(
        wide,
        partition_cols,
        [a.column for a in attributes if a not in high_cardinality],
    )
    output_cols = [*entities.columns, *[attribute.column for attribute in attributes]]
    if count_as:
        factors = [
            "_n",
            *[f"coalesce(_{attribute.column}_n, 1)" for attribute in high_cardinality],
        ]
        output_cols.append(F.expr(" * ".join(factors)).alias(count_as))
    return wide.select(*output_cols)


def _find_high_cardinality_attributes(
    master: DataFrame, attributes: Sequence[Attribute]
) -> list[Attribute]:
    def find_oversized_groups(*keys: str) -> DataFrame:
        groups = filter_by_attributes(master, attributes).groupBy(*keys).count()
        return groups.where(F.col("count") > MAX_COLLECTED_VALUES)

    # Counting by ID alone is much cheaper and almost always rules out oversized groups.
    if find_oversized_groups("entity_id").isEmpty():
        return []
    names = {
        name
        for (name,) in find_oversized_groups("entity_id", "name")
        .select("name")
        .distinct()
        .collect()
    }
    return [attribute for attribute in attributes if attribute.name in names]


def _collect_value_sets(
    df: DataFrame,
    attributes: Sequence[Attribute],
    high_cardinality: Sequence[Attribute],
    fault_predicates: Mapping[Attribute, Column],
) -> DataFrame:
    """Collect arrays of distinct values (including null) and a validation flag per entity.

    All attributes must belong to the same entity type.
    """
    key = attributes[0].key
    to_collect = [
        attribute for attribute in attributes if attribute not in high_cardinality
    ]
    to_check = [attribute for attribute in attributes if attribute in fault_predicates]

    def mask_unused_values(column: str) -> Column:
        names = [
            attribute.name for attribute in to_collect if attribute.stored_in == column
        ]
        return F.when(F.col("name").isin(names), F.col(column)).alias(column)

    entry = F.struct(
        "name", *map(mask_unused_values, sorted({a.stored_in for a in to_collect}))
    )
    is_invalid = any_of(
        (F.col("name") == a.name) & is_true(fault_predicates[a]) for a in to_check
    )
    presence_checks = [
        f"array_contains(entries.name, {attribute.name!r})" for attribute in to_check
    ]
    array_exprs = [
        f"filter(entries, entry -> entry.name = {a.name!r}).{a.stored_in} AS {a.column}"
        for a in to_collect
    ]
    return (
        df.groupBy(key)
        .agg(
            F.collect_set(entry).alias("entries"), F.bool_or(is_invalid).alias("faulty")
        )
        .selectExpr(
            key,
            *array_exprs,
            f"{' AND '.join(['NOT faulty', *presence_checks])} AS _{key}_is_sound",
        )
    )


def _explode_combinations(
    df: DataFrame, partition_cols: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode array columns into their Cartesian product, with the combination count in `_n`.

    An empty array yields null. To avoid skew, chunks of combination indices are distributed across
    tasks before being exploded. Each index is decoded as a mixed-radix number to select elements.
    """
    n_tasks = get_shuffle_partitions(df)
    chunk_size = _COMBINATIONS_PER_CHUNK
    n_splits = _SPLITS_PER_TASK * n_tasks
    last_chunk = f"(_n - 1) div {chunk_size}"
    elements, size_product = {}, "1L"
    for name in array_cols:
        size = f"greatest(size({name}), 1)"
        elements[name] = F.expr(
            f"get({name}, int(_number div ({size_product}) % {size}))"
        )
        size_product = f"{size_product} * {size}"
    indices = f"sequence(_run * {chunk_size}, least((_run + 1) * {chunk_size}, _n) - 1)"
    return (
        df.withColumn("_n", F.expr(size_product))
        .withColumn(
            "_piece",
            F.expr(f"explode(sequence(0L, least({last_chunk}, {n_splits - 1})))"),
        )
        .repartition(n_tasks, *partition_cols, "_piece")
        .withColumn(
            "_run", F.expr(f"explode(sequence(_piece, {last_chunk}, {n_splits}L))")
        )
        .withColumn("_number", F.expr(f"explode({indices})"))
        .withColumns(elements)
    )
