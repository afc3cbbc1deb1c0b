"""Distributed operators against brute-force versions on small made-up inputs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import geom_df, polygon, rect
from mapforge.operators.components import connected_components
from mapforge.operators.ids import assign_ids
from mapforge.operators.spatial import box_pairs


def union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(n_nodes):
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    n = 300
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(0, 120)]  # a long chain
    edges += [(5, 5), (3, 4), (4, 3)]  # a self loop and a repeat
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    want = union_find(n, edges)
    linked = {v for e in edges for v in e if e[0] != e[1]}
    assert {v: want[v] for v in linked} == {v: got[v] for v in linked}


boxes = st.lists(
    st.tuples(
        st.floats(-500, 500), st.floats(-500, 500), st.floats(0, 300), st.floats(0, 300)
    ),
    min_size=0,
    max_size=25,
)


@settings(max_examples=8, deadline=None)
@given(left=boxes, right=boxes, cell=st.sampled_from([50.0, 137.0, 1000.0]))
def test_box_pairs_equal_brute_force(spark, left, right, cell):
    def frame(rows, p):
        data = [(i, (x, y, x + w, y + h)) for i, (x, y, w, h) in enumerate(rows)]
        return spark.createDataFrame(
            data,
            f"{p}_id int, {p}_box struct<min_x:double,min_y:double,max_x:double,max_y:double>",
        )

    got = sorted(
        (r[0], r[1]) for r in box_pairs(frame(left, "l"), frame(right, "r"), cell).select("l_id", "r_id").collect()
    )
    want = sorted(
        (i, j)
        for i, (x, y, w, h) in enumerate(left)
        for j, (u, v, s, t) in enumerate(right)
        if x <= u + s and u <= x + w and y <= v + t and v <= y + h
    )
    assert got == want


def test_assign_ids_dense_per_group(spark):
    rows = [(g, k) for g in ("a", "b", "c") for k in range(0, 300, 3 if g != "b" else 7)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, k bigint")
    out = assign_ids(df, ["k"], group_by=["g"], num_partitions=5).collect()
    for g in ("a", "b", "c"):
        mine = sorted((r["k"], r["fid"]) for r in out if r["g"] == g)
        assert [f for _, f in mine] == list(range(1, len(mine) + 1))


rects = st.lists(
    st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 12), st.integers(1, 12)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(rows=rects, cell=st.sampled_from([7.0, 25.0, 500.0]))
def test_touching_components_equal_brute_force(spark, rows, cell):
    from helpers import geom_df, polygon, rect
    from mapforge.plans.buildings import touching_components

    df = geom_df(spark, [(k, polygon(rect(x, y, w, h))) for k, (x, y, w, h) in enumerate(rows)], "key bigint")
    got = {r["key"]: r["component"] for r in touching_components(df, "key", "geom", cell).collect()}
    # closed axis-aligned rectangles meet exactly when their extents overlap, touching included
    edges = [
        (i, j)
        for i, (x, y, w, h) in enumerate(rows)
        for j, (u, v, s, t) in enumerate(rows)
        if i < j and x <= u + s and u <= x + w and y <= v + t and v <= y + h
    ]
    assert got == union_find(len(rows), edges)


def test_groups_of_small_and_large_shapes(spark):
    from mapforge.plans.buildings import touching_components

    small = {i: rect(i * 30, 0, 10, 10) for i in range(10, 30)}  # apart from each other
    small |= {40: rect(0, 500, 10, 10), 41: rect(10, 500, 10, 10), 42: rect(20, 510, 10, 10)}  # edge, then corner
    large = {5: rect(300, 10, 400, 5), 6: rect(0, 900, 900, 5), 7: rect(0, 905, 900, 5)}
    shapes = geom_df(spark, [(k, polygon(r)) for k, r in (small | large).items()])
    got = {r.id: r.component for r in touching_components(shapes, "id", "geom", 20.0).collect()}
    on_strip = [i for i in range(10, 30) if 290 <= i * 30 <= 700]
    want = {k: k for k in small | large} | {k: 5 for k in on_strip} | {41: 40, 42: 40, 7: 6}
    assert got == want
