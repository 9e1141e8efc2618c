from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from clicksieve.operators import similarity
from clicksieve.operators.graph import connected_components
from clicksieve.operators.similarity import likely_similar_sets, similar_sets
from clicksieve.reports.click_farms import dense_click_blocks, assign_block_ids
from tests.builders import event, create_events_df, create_df, rows_of


@pytest.fixture(scope="module")
def sets() -> dict[str, set[int]]:
    """Generate groups of sets near the similarity thresholds, spanning each size-level boundary."""
    rng, sets_by_ip = random.Random(0), {}
    for size in (4, 5, 6, 9, 15, 16, 17, 31, 33, 64, 255, 511, 513, 1100, 2100):
        universe = range(max(40, 3 * size))
        base_items = rng.sample(universe, size)
        for variant in range(12):
            sampled = rng.sample(
                base_items, round(size * rng.choice([0.5, 0.7, 0.8, 0.9, 1, 1]))
            )
            noise = rng.sample(universe, round(size * rng.choice([0, 0, 0.1, 0.3])))
            sets_by_ip[f"{size}-{variant}"] = {*sampled, *noise}
    return sets_by_ip


@pytest.mark.parametrize(
    "threshold, crowded_above",
    [
        (Fraction(1, 2), 1),
        (Fraction(1, 2), 12),
        (Fraction(7, 10), 1000),
        (Fraction(1, 5), 1),
    ],
)
def test_similarity_search_matches_brute_force(spark, sets, threshold, crowded_above):
    expected = [
        (a, b, overlap, len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        >= max(5, threshold * len(sets[a] | sets[b]))
    ]
    df = create_df(
        spark, [(ip, item) for ip in sets for item in sets[ip]], "ip string, item int"
    )
    result = similar_sets(
        df, ["item"], threshold, min_shared=5, crowded_above=crowded_above
    )
    assert rows_of(result.pairs().drop("similarity")) == expected


def test_lsh_candidates_scale_linearly_without_rare_items(spark, monkeypatch):
    count_shared = similarity._count_shared
    candidate_counts = []

    def count_shared_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return count_shared(pairs, *args)

    monkeypatch.setattr(similarity, "_count_shared", count_shared_spy)
    for num_ips in (250, 16_000):
        # Each pair of IPs shares 20 samples from 1000 skewed items; each IP adds one unique item.
        item_expr = (
            "int(pow(pmod(xxhash64(id div 42, id % 21), 10000) / 10000, 2) * 1000)"
        )
        df = spark.range(21 * num_ips).selectExpr(
            "string(id div 21) AS ip", f"if(id % 21 = 0, -1 - id, {item_expr}) AS item"
        )
        assert (
            likely_similar_sets(df, ["item"], Fraction(7, 10)).links.count()
            == num_ips / 2
        )
    assert candidate_counts[1] < 1.5 * 64 * candidate_counts[0]


def test_identical_sets_are_deduplicated_before_search(spark):
    duplicates = spark.range(6 * 20_000).selectExpr(
        "string(id div 6) AS ip", "id % 6 AS item"
    )
    result = similar_sets(duplicates, ["item"], Fraction(1, 2), min_shared=5)
    assert rows_of(result.links, "a", "b") == [("0", "0")]
    assert rows_of(result.membership.select("group", "twins").distinct()) == [
        ("0", 20_000)
    ]


def test_items_common_to_all_sets_produce_no_pairs(spark):
    df = spark.range(12 * 30_000).selectExpr(
        "string(id div 12) AS ip",
        "if(id % 12 < 4, id % 12, xxhash64(id % 12, pmod(xxhash64(id), 5000))) AS item",
    )
    assert similar_sets(df, ["item"], Fraction(1, 2), min_shared=5).links.isEmpty()


def test_many_sets_just_below_threshold_produce_no_pairs(spark):
    df = spark.range(95 * 10_000).selectExpr(
        "string(id div 95) AS ip", "if(id % 95 < 63, id % 95, -id) AS item"
    )
    assert similar_sets(df, ["item"], Fraction(1, 2), min_shared=5).links.isEmpty()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(300), 300)
    star_edges = [(2000, leaf) for leaf in range(1000, 1100)]
    edges = [*itertools.pairwise(chain), *star_edges, (7000, 7000)]
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1100), 2000]]
    assert (
        rows_of(connected_components(create_df(spark, edges, "a int, b int")))
        == expected
    )


def test_label_propagation_runs_until_convergence(spark):
    edges = [(f"{ip}", category, 0) for ip in range(24) for category in (ip, ip + 1)]
    assignments = assign_block_ids(
        create_df(spark, edges, "ip string, category_id int, span int")
    )
    assert assignments.select("block_id").distinct().count() == 1


def test_injected_click_farms_are_detected_despite_noise(spark):
    rng = random.Random(0)
    farms = [
        {f"farm {farm} member {member}" for member in range(15)} for farm in range(2)
    ]
    human_ips = [f"person {i}" for i in range(400)]

    def sample_target() -> tuple[int, int]:
        return 600 * rng.randrange(60), rng.randrange(50)

    clicks = [
        (ip, *sample_target())
        for ip in [*human_ips, *sorted(farms[0] | farms[1])]
        for _ in range(8)
    ]
    clicks += [("gateway", *sample_target()) for _ in range(6000)]
    for farm in farms:
        targets = [sample_target() for _ in range(7)]
        clicks += [
            (ip, *target) for ip in sorted(farm) for target in rng.sample(targets, 5)
        ]
    rows = [event(second, "click", ip, category) for ip, second, category in clicks]

    members = rows_of(
        dense_click_blocks(create_events_df(spark, rows)), "block_id", "ip"
    )
    by_block = itertools.groupby(members, lambda row: row[0])
    blocks = [{ip for _, ip in block} for _, block in by_block]
    assert sorted(map(sorted, blocks)) == sorted(map(sorted, farms))
