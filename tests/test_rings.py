"""Follow rings against peeling and searching the graph account by account."""

import random

from followcast.operators.rings import account_links, rings
from followcast.plans.graph import creator_follow_graph_snapshot
from followcast.plans.rings import follow_rings


def _expected(edges):
    around = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    core, left, k = {}, {a: set(n) for a, n in around.items()}, 0
    while left:
        a = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[a]))
        core[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    out = []
    for a in around:
        seen, todo = {a}, [a]
        while todo:
            new = {b for b in around[todo.pop()] if core[b] >= core[a]} - seen
            seen |= new
            todo += new
        out.append((a, len(around[a]), core[a], min(seen)))
    return sorted(out)


def _found(df):
    return sorted(tuple(r) for r in df.select("account_id", "links", "core", "ring_id").collect())


def test_rings_of_all_cores(spark, tmp_path):
    rnd = random.Random(4)
    edges = [(rnd.randrange(150), rnd.randrange(150)) for _ in range(170)]
    # Dense groups of several sizes whose members have high and low ids, some joined through others.
    for size in (4, 5, 6, 6, 9):
        group = rnd.sample(range(150), size)
        edges += [(a, b) for a in group for b in group if a < b]
    # One account that very many follow, repeated and mutual follows, and rows without an account.
    edges += [(k, 999) for k in range(200, 400)] + edges[:20] + [(b, a) for a, b in edges[:20]] + [(None, 3), (3, None), (7, 7)]
    links = account_links(spark.createDataFrame(edges, "user_id long, creator_id long"))
    want = _expected(edges)
    assert len({core for _, _, core, _ in want}) >= 5
    assert _found(rings(links, str(tmp_path))) == want


def test_no_follows_make_no_rings(spark, tmp_path):
    assert _found(rings(account_links(spark.createDataFrame([], "user_id long, creator_id long")), str(tmp_path))) == []


def test_rings_of_the_stored_graph(spark, odd):
    edges = [(r.user_id, r.creator_id) for r in creator_follow_graph_snapshot(spark, odd).collect()]
    assert _found(follow_rings(spark, odd)) == _expected(edges)


def test_tables_of_accounts_are_not_sent_through_the_driver(spark, tmp_path):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "user_id long, creator_id long")
    found = rings(account_links(edges), str(tmp_path / "rings"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
