import numpy as np

from feedhouse.plans.friends import friend_influence


def exact(lists, damping=0.85):
    names = sorted(set(lists) | {v for links in lists.values() for v in links})
    place, n = {v: i for i, v in enumerate(names)}, len(names)
    moves = np.zeros((n, n))
    for v in names:
        links = lists.get(v) or names  # the mass of users who list nobody goes to all
        for w in links:
            moves[place[w], place[v]] += 1 / len(links)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * moves, np.full(n, (1 - damping) / n))))


def test_influence_is_the_solution_of_its_equations(spark):
    rng = np.random.default_rng(7)
    lists = {f"u{i}": sorted({f"u{j}" for j in rng.integers(0, 60, 4)} - {f"u{i}"}) for i in range(40)}
    lists |= {"pair 1": ["pair 2"], "pair 2": ["pair 1"], "fan": ["star"], "Fan": ["star"]} | {f"crowd{i}": ["star", "u0"] for i in range(80)}
    rows = [(u, ", ".join(f + ["", u, f[0]])) for u, f in lists.items()] + [("alone", ""), ("nobody", None)]
    found = {r.user_id: r.influence for r in friend_influence(spark.createDataFrame(rows, "user_id string, friends string")).collect()}
    expected = exact(lists)
    assert set(found) == set(expected) and abs(sum(found.values()) - 1) < 1e-6
    assert max(abs(found[u] / expected[u] - 1) for u in found) < 0.003


def test_nobody_lists_anybody(spark):
    assert friend_influence(spark.createDataFrame([("a", None)], "user_id string, friends string")).count() == 0
