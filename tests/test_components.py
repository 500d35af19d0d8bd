"""Connected components against a plain search, with hubs, long chains and repeated links."""

from __future__ import annotations

import random

from gaugeworks.operators.components import components
from gaugeworks.operators.hot_keys import join_hot


def test_components_equal_a_plain_search(spark):
    draw = random.Random(2)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(350)]
    links += [(1000 + n, 1001 + n) for n in range(40)] + [(2500, 2000 + n) for n in range(400)] * 2 + [(2399, 3000), (7, 7)]
    root = {n: n for link in links if link[0] != link[1] for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    got = {r["node"]: r["root"] for r in found}
    assert len(got) == len(found) and all(got.get(n, n) == top for n, top in root.items())
    assert got[3000] == got[2500] == 2000 and got[1040] == 1000 and 7 not in got.keys() - root.keys()


def test_hot_keys_join_like_others(spark):
    rows = [(0, n) for n in range(3000)] + [(n % 1500 + 1, n) for n in range(3000)] + [(None, 1), (9999, 1)]
    counts = [(0, "hot", 3000)] + [(n, f"v{n}", 2) for n in range(1, 1501)]
    got = join_hot(spark.createDataFrame(rows, "k long, x long"), spark.createDataFrame(counts, "k long, value string, n long"), "k", 6000)
    values = {k: value for k, value, _ in counts}
    assert sorted(tuple(r) for r in got.collect()) == sorted((k, x, values[k]) for k, x in rows if k in values)
