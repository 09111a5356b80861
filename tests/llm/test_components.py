"""Tests for connected components and the tiling of large buckets for pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

from lineloom.llm.components import connected_components
from lineloom.llm.joins import assign_tiles
from tests.builders import make_dataframe
from tests.compare import collect_sorted_rows
from tests.llm.corpus import find_connected_components


def test_connects_chains_and_stars_across_tasks_with_low_memory_limit(
    spark, as_if_large
):
    ids = random.Random(1).sample(range(-5000, 5000), 700)
    edges = [
        *pairwise(ids[:300]),
        *[(9999, leaf) for leaf in ids[300:600]],
        *zip(ids[600::2], ids[601::2]),
    ]
    rows = [(max(edge), min(edge)) for edge in edges * 2] + [(ids[0], ids[0])]
    components_df = connected_components(
        make_dataframe(spark, "node long, parent long", rows), links_in_memory=10
    )
    expected = find_connected_components([*ids, 9999], edges)
    assert dict(collect_sorted_rows(components_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_tiles_are_bounded_and_cover_each_host_probe_pair_once(spark):
    members = [("hot", member_id, member_id % 3 == 0) for member_id in range(150)]
    members += [
        ("pair", 200, True),
        ("pair", 201, False),
        ("alone", 300, True),
        ("guests", 400, False),
    ]
    members_df = make_dataframe(
        spark, "bucket string, member long, at_home boolean", members
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, ["bucket"], "member", 10).collect():
        tiles[row.bucket, row.host_slice, row.probe_slice].append(row)

    pairs = (pair for tile in tiles.values() for pair in product(tile, tile))
    pair_counts = Counter(
        (host.member, probe.member)
        for host, probe in pairs
        if host.is_host and probe.is_probe
    )
    bucket_pairs = [
        (host, probe)
        for host, probe in product(members, members)
        if host[0] == probe[0] != "alone"
    ]
    assert pair_counts == Counter(
        (host[1], probe[1]) for host, probe in bucket_pairs if host[2]
    )
    assert max(map(len, tiles.values())) < 40
