from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indexwarden.master.catalog import ECONOMY_ID, ISIN, NAME, RIC
from indexwarden.operators.attributes import MAX_COLLECTED_VALUES, with_attributes
from tests.builders import attribute, make_df, make_tables
from tests.comparison import assert_same_rows

ATTRIBUTES = (ISIN, NAME.from_source(1), ECONOMY_ID, RIC)
MEMBERS = [(1, 1), (1, 2), (2, 2), (3, 4), (None, 1)]


def assert_returns_all_combinations(spark, master_rows):
    def get_values(attr, entity_id):
        values = {
            row[attr.stored_in]
            for row in master_rows
            if (row["name"], row["entity_id"]) == (attr.name, entity_id)
            and attr.source in (None, row["provider_query_id"])
        }
        return values or {None}

    expected = []
    for security_id, listing_id in MEMBERS:
        combinations = list(
            product(
                *(
                    get_values(attr, listing_id if attr is RIC else security_id)
                    for attr in ATTRIBUTES
                )
            )
        )
        expected += [
            (security_id, listing_id, *row, len(combinations)) for row in combinations
        ]

    members_df = make_df(spark, MEMBERS, "security_id bigint, listing_id bigint")
    master_df = make_tables(spark, master_attributes=master_rows).master_attributes
    assert_same_rows(
        with_attributes(members_df, master_df, ATTRIBUTES, count_as="n").collect(),
        expected,
    )


@st.composite
def master_row(draw):
    attr = draw(st.sampled_from(ATTRIBUTES))
    value = draw(
        st.sampled_from([None, 1, 2, 3] if attr is ECONOMY_ID else [None, "", "a", "b"])
    )
    return attribute(
        attr, draw(st.integers(1, 3)), value, source=draw(st.sampled_from([1, 2]))
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(master_row(), min_size=15, max_size=60))
def test_returns_all_combinations_of_conflicting_and_null_values(spark, master_rows):
    assert_returns_all_combinations(spark, master_rows)


@pytest.mark.parametrize("n_distinct", [2, MAX_COLLECTED_VALUES + 1])
def test_preserves_all_values_when_entity_exceeds_collect_limit(
    spark, configure, n_distinct
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    name_rows = [
        attribute(NAME, 1, str(n % n_distinct)) for n in range(MAX_COLLECTED_VALUES + 1)
    ]
    other_rows = [
        attribute(ISIN, 1, "a"),
        attribute(ISIN, 1, None),
        attribute(NAME, 2, "b"),
    ]
    assert_returns_all_combinations(spark, name_rows + other_rows)
