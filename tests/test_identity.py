"""Tests for clustering and fuzzy matching against a brute-force reference. All customer data is synthetic."""

import random
from functools import cache
from itertools import combinations, pairwise

import pytest

from daybook.operators import similarity
from daybook.operators.components import find_connected_components
from daybook.reports.identity import customer_near_duplicates
from daybook.schemas import LONG, TEXT, build_schema
from daybook.sources.datasets import create_dataframe
from tests.support import query_duckdb, values


@cache
def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


def reference_fuzzy_matches(rows, max_edits):
    min_edits = {}
    for (a, block, text), (b, other_block, other_text) in combinations(sorted(rows), 2):
        if a != b and block == other_block:
            min_edits[a, b] = min(
                edit_distance(text, other_text), min_edits.get((a, b), max_edits + 1)
            )
    return sorted(
        (*pair, edits) for pair, edits in min_edits.items() if edits <= max_edits
    )


def test_connected_components_of_long_chain_star_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-150, 150), 300)
    leaves = range(1000, 3000)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in leaves),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    components_df = find_connected_components(
        create_dataframe(spark, edges, build_schema(a=LONG, b=LONG))
    )
    assert values(components_df, "node", "root") == [
        *((node, -150) for node in range(-149, 150)),
        *((node, 1000) for node in [*leaves[1:], 5000]),
        (8001, 8000),
    ]


@pytest.mark.parametrize(
    ("max_edits", "crowd", "gram"),
    [(2, 10_000, 5), (2, 8, 5), (2, 0, 5), (1, 8, 5), (3, 8, 5), (1, 0, 1)],
)
def test_finds_all_similar_pairs_regardless_of_segment_skew(
    spark, monkeypatch, max_edits, crowd, gram
):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "GRAM", gram)
    monkeypatch.setattr(similarity, "HOLDERS_PER_SHARE", 3)
    rng = random.Random(4)
    rows = [
        (
            rng.randrange(350),
            rng.choice("xy"),
            "".join(rng.choices("aabé\U0001f334", k=rng.randrange(10))),
        )
        for _ in range(400)
    ]
    texts_df = create_dataframe(
        spark, rows, build_schema(id=LONG, block=TEXT, text=TEXT)
    )
    pairs_df = similarity.find_similar_id_pairs(texts_df, max_edits)
    assert values(pairs_df, "id", "other_id", "edits") == reference_fuzzy_matches(
        rows, max_edits
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_near_duplicates_match_brute_force_within_each_locality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    current_customers = query_duckdb(
        data_dir,
        """SELECT customer_id, string_split(customer_address, chr(10))[-1], lower(trim(customer_name, ' '))
           FROM stored_customers
           WHERE valid_to = '9999-12-31' AND customer_id IS NOT NULL
             AND regexp_full_match(customer_address[-5:], '[0-9]{5}')""",
    )
    expected = reference_fuzzy_matches(
        [tuple(row.values()) for row in current_customers.to_pylist()], max_edits=2
    )
    pairs_df = customer_near_duplicates(spark, data_dir)
    assert expected and values(pairs_df, "customer_id", "other_id", "edits") == expected


def test_long_names_with_common_prefix_avoid_deletion_signature_explosion(spark):
    rng = random.Random(5)
    prefix = "".join(rng.choices("abcdefgh", k=5000))
    names = [prefix + "".join(rng.choices("abcdefgh", k=20)) for _ in range(40)]
    rows = [(row_id, "x", name) for row_id, name in enumerate([*names, names[7][1:-1]])]
    pairs_df = similarity.find_similar_id_pairs(
        create_dataframe(spark, rows, build_schema(id=LONG, block=TEXT, text=TEXT)), 2
    )
    assert values(pairs_df, "id", "other_id", "edits") == [(7, 40, 2)]


def test_finds_all_similar_pairs_near_long_name_threshold(spark):
    rng = random.Random(6)
    names = ["".join(rng.choices("abc", k=45))]
    while len(names) < 70:
        name, pos = rng.choice(names), rng.randrange(46)
        names.append(
            name[:pos] + rng.choice(["", "a", "é"]) + name[pos + rng.randrange(2) :]
        )
    rows = [(row_id, "x", name) for row_id, name in enumerate(names)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(similarity, "CROWD", 0)
        pairs_df = similarity.find_similar_id_pairs(
            create_dataframe(spark, rows, build_schema(id=LONG, block=TEXT, text=TEXT)),
            2,
        )
    assert values(pairs_df, "id", "other_id", "edits") == reference_fuzzy_matches(
        rows, 2
    )
