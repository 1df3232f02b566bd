import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from reelmart.operators import memberships
from reelmart.operators.components import connected_components
from reelmart.operators.ordered import Groups, max_before, sum_before
from reelmart.operators.rows import replicate_rows
from reelmart.plans.catalogue import jobs as catalogue
from reelmart.plans.catalogue.lists import cast_links
from reelmart.sources.inputs import read_tables
from tests.compare import assert_same_rows, rows
from tests.data import create_df


def count_shared_groups(links):
    """Return the number of groups each member shares with every other member."""
    members_by_group = defaultdict(list)
    weights = defaultdict(Counter)
    for member, group in links:
        members_by_group[group].append(member)
    for group in members_by_group.values():
        for source, target in permutations(group, 2):
            weights[source][target] += 1
    return weights


@pytest.mark.parametrize("crowded", [[], [0], [0, 1, 2]])
def test_running_aggregates_do_not_depend_on_which_groups_are_split(
    spark, as_if_large, crowded
):
    rng = random.Random(1)
    values = [
        (rng.choice([0, 0, 1, 2]), n, rng.choice([None, -2, 1, n])) for n in range(200)
    ]
    expected = []
    for key, position, value in values:
        preceding = [v for k, _, v in values[:position] if k == key and v is not None]
        expected.append(
            (key, position, value, sum(preceding), max(preceding, default=None))
        )
    result = Groups("key", crowded).scan(
        create_df(
            spark, "key int, position int, value int", rng.sample(values, len(values))
        ),
        ["position"],
        sum=sum_before(col("value")),
        max=max_before(col("value")),
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    ("keys", "crowded"),
    [([1] * 12 + [2] * 6 + [None] * 12, [1]), ([1] * 5, []), ([], [])],
)
def test_only_groups_above_size_and_share_thresholds_are_skewed(
    spark, as_if_large, keys, crowded
):
    assert (
        Groups.measure(create_df(spark, "key int", zip(keys)), "key").crowded == crowded
    )


def test_replicate_rows_numbers_copies_across_chunks(spark):
    counts = create_df(spark, "times long", zip([0, 1, 3, 7]))
    copies = replicate_rows(counts, col("times"), "copy", chunk=3)
    assert_same_rows(
        copies, [(times, n + 1) for times in (1, 3, 7) for n in range(times)]
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(-1, n) for n in range(1000, 1100)]
    cycles = [(2000, 2001), (2001, 2000), (7777, 7777)]
    edges = create_df(spark, "a long, b long", chain + star + cycles)
    nodes_by_component = defaultdict(set)
    for node, component in rows(connected_components(edges)):
        nodes_by_component[component].add(node)
    expected = [{2000, 2001}, {-1, *range(1000, 1100)}, set(range(301))]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_shortest_distances_on_chain_longer_than_checkpoint_interval(
    spark, monkeypatch
):
    monkeypatch.setattr(memberships, "LEVELS_PER_CUT", 3)
    links = [(n + step, n) for n in range(8) for step in (0, 1)] + [(50, 50)]
    distances = memberships.shortest_distances(
        create_df(spark, "member long, group long", links),
        create_df(spark, "member long", [(0,)]),
    )
    assert_same_rows(distances, [(n, n - 1 if n else None, n) for n in range(9)])


def test_actor_separation_starts_from_lowest_actor_id_when_no_films_exist(
    spark, make_data
):
    distances = catalogue.actor_separation(spark, make_data(actor=[{}, {}]))
    assert_same_rows(distances, [(1, 0, None), (2, None, None)])


@pytest.mark.parametrize("small_group", [1, 4, 100])
def test_neighbours_are_counted_once_for_any_group_size_threshold(spark, small_group):
    rng = random.Random(1)
    sizes = [30, 25, 10, 5, 4, 3, 2, 2, 2, 1]
    links = [
        (member, g)
        for g, size in enumerate(sizes)
        for member in rng.sample(range(60), size)
    ]
    links_df = memberships.with_group_size(
        create_df(spark, "member long, group long", links)
    )
    expected = [
        (member, len(others)) for member, others in count_shared_groups(links).items()
    ]
    assert_same_rows(memberships.neighbour_counts(links_df, small_group), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_actor_influence_matches_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = read_tables(spark, data_dir)
    actors = [actor_id for (actor_id,) in rows(tables["actor"].select("actor_id"))]
    weights = count_shared_groups(rows(cast_links(tables)))
    scores = {actor: 1 / len(actors) for actor in actors}
    for _ in range(20):
        contributions = Counter()
        for actor in actors:
            targets = weights[actor] or Counter(actors)
            for target, weight in targets.items():
                contributions[target] += scores[actor] * weight / targets.total()
        scores = {
            actor: 0.15 / len(actors) + 0.85 * contributions[actor] for actor in actors
        }
    expected = [(actor, len(weights[actor]), scores[actor]) for actor in actors]
    assert_same_rows(catalogue.actor_influence(spark, data_dir), expected)
