"""Single-machine reference checks for queries whose results cannot be expressed in SQL.

Each check is named after its query and takes the result rows and the data directory.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from marketmesh.plans import sql
from tests.compare import assert_same_rows, sql_rows

_DATED_PAIRS = (
    "user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL"
)
_CUTOFF = "TIMESTAMP '2026-10-24'"


def _select(data_dir, query):
    return sql_rows(data_dir, f"WITH {sql.ARCHIVE_GRAPH}, {sql.STORE} {query}")


def _read_edges(data_dir, relation="edges"):
    return _select(data_dir, f"SELECT src, dst FROM {relation}")


def _ids(data_dir, relation="vertices"):
    return {id for (id,) in _select(data_dir, f"SELECT id FROM {relation}")}


def _top_seller_ids(data_dir, count):
    return [
        id
        for (id,) in _select(data_dir, f", {sql.leading_sellers(count)} FROM leaders")
    ]


def _ends(edges):
    """Build an undirected adjacency list, preserving parallel edges."""
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    return dict(adjacency)


def _group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def _hops(adjacency, source, max_hops=math.inf):
    hops, frontier, distance = {source: 0}, {source}, 0
    while frontier and distance < max_hops:
        distance += 1
        frontier = {
            neighbor for id in frontier for neighbor in adjacency.get(id, ())
        } - hops.keys()
        hops |= dict.fromkeys(frontier, distance)
    return hops


def _components(ids, edges):
    adjacency, labels = _ends(edges), {}
    for id in sorted(ids | adjacency.keys()):
        if id not in labels:
            labels |= dict.fromkeys(_hops(adjacency, id), id)
    return labels


def _run_power_iteration(adjacency, scores, restart, steps):
    for _ in range(steps):
        contribs = {
            id: scores.get(id, 0) / len(neighbors)
            for id, neighbors in adjacency.items()
        }
        scores = {
            id: 0.15 * restart.get(id, 0)
            + 0.85 * sum(contribs[neighbor] for neighbor in neighbors)
            for id, neighbors in adjacency.items()
        }
    return scores


def _assert_close(pairs, min_fraction, rel_tol, abs_tol):
    """Assert that at least ``min_fraction`` of (estimate, exact) pairs meet either tolerance."""
    is_close = [
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    ]
    assert sum(is_close) >= min_fraction * len(is_close)


def connected_components(result, data_dir):
    labels = _components(_ids(data_dir), _read_edges(data_dir))
    sizes = Counter(labels.values())
    assert_same_rows(
        result, [(id, label, sizes[label]) for id, label in labels.items()]
    )


def incremental_components(result, data_dir):
    old_edges = _read_edges(data_dir, "kept_edges")
    old = _components(_ids(data_dir, "kept_vertices"), old_edges)
    new = _components(old.keys() | _ids(data_dir), old_edges + _read_edges(data_dir))
    merged = Counter(new[label] for label in set(old.values()))
    assert_same_rows(
        result, [(id, old.get(id), label, merged[label]) for id, label in new.items()]
    )


def pagerank(result, data_dir):
    adjacency = _ends(_read_edges(data_dir))
    uniform = {id: 1 / len(adjacency) for id in adjacency}
    exact = _run_power_iteration(adjacency, uniform, uniform, steps=90)
    assert_same_rows(
        [row[:2] for row in result], [(id, len(adjacency[id])) for id in adjacency]
    )
    _assert_close([(score, exact[id]) for id, _, score in result], 1, 0.01, 0)


def personalized_pagerank(result, data_dir):
    adjacency = _ends(_read_edges(data_dir))
    expected = []
    for source in _top_seller_ids(data_dir, 1):
        scores = _run_power_iteration(adjacency, {source: 1}, {source: 1}, steps=10)
        expected = [(id, source, score) for id, score in scores.items() if score > 0]
    assert_same_rows(result, expected)


def hubs_and_authorities(result, data_dir):
    edges = _read_edges(data_dir)
    hub = authority = dict.fromkeys(_ends(edges), 1.0)

    def propagate_scores(scores, directed_edges):
        totals = dict.fromkeys(scores, 0.0)
        for src, dst in directed_edges:
            totals[dst] += scores[src]
        norm = sum(totals.values())
        return {id: total / norm for id, total in totals.items()}

    for _ in range(10):
        authority = propagate_scores(hub, edges)
        hub = propagate_scores(authority, [(dst, src) for src, dst in edges])
    assert_same_rows(result, [(id, hub[id], authority[id]) for id in hub])


def modularity(result, data_dir):
    edges = _read_edges(data_dir)
    community = {row[0]: row[2] for row in result}
    volumes = Counter(community[id] for edge in edges for id in edge)
    internal_edges = sum(community[src] == community[dst] for src, dst in edges)
    return internal_edges / len(edges) - sum(
        (v / 2 / len(edges)) ** 2 for v in volumes.values()
    )


def graph_communities(result, data_dir):
    edges = _read_edges(data_dir)
    adjacency = _ends(edges)
    components = _components(set(), edges)
    members = _group_by_key((community, id) for id, _, community, _ in result)
    expected = [
        (id, len(adjacency[id]), min(ids), len(ids))
        for ids in members.values()
        for id in ids
    ]
    assert sorted(row[0] for row in result) == sorted(adjacency)
    assert_same_rows(result, expected)
    assert all(
        components[id] == components[community] for id, _, community, _ in result
    )
    if len(adjacency) >= 500:
        assert modularity(result, data_dir) >= 0.3


def hop_distances(result, data_dir):
    adjacency = _ends(_read_edges(data_dir))
    expected = []
    for source in _top_seller_ids(data_dir, 3):
        hops = _hops(adjacency, source)
        for id, distance in hops.items():
            predecessors = (v for v in adjacency.get(id, ()) if hops[v] == distance - 1)
            expected.append((source, id, distance, min(predecessors, default=None)))
    assert_same_rows(result, expected)


def butterfly_counts(result, data_dir):
    edges = {
        ((src, "account"), (dst, "product")) for src, dst, *_ in _read_edges(data_dir)
    }
    adjacency = _group_by_key(pair for edge in edges for pair in (edge, edge[::-1]))
    expected = []
    for vertex, neighbors in adjacency.items():
        wedges = Counter(
            v for neighbor in neighbors for v in adjacency[neighbor] if v != vertex
        )
        butterflies = sum(math.comb(count, 2) for count in wedges.values())
        paths = sum(count * (len(adjacency[v]) - 1) for v, count in wedges.items())
        clustering = 2 * butterflies / paths if paths else None
        expected.append((*vertex, len(neighbors), butterflies, paths, clustering))
    assert_same_rows(result, expected)


def core_numbers(result, data_dir):
    adjacency = _ends(edge for edge in _read_edges(data_dir) if edge[0] != edge[1])
    remaining = {id: set(neighbors) for id, neighbors in adjacency.items()}
    expected, k = [], 0
    while remaining:
        k += 1
        to_remove = [id for id, neighbors in remaining.items() if len(neighbors) <= k]
        while to_remove:
            id = to_remove.pop()
            expected.append((id, len(set(adjacency[id])), k))
            for neighbor in remaining.pop(id):
                remaining[neighbor].remove(id)
                if len(remaining[neighbor]) == k:
                    to_remove.append(neighbor)
    assert_same_rows(result, expected)


def approx_hop_reach(result, data_dir):
    adjacency = _ends(_read_edges(data_dir))
    reachable = {id: 1 << index for index, id in enumerate(adjacency)}
    assert sorted(row[0] for row in result) == sorted(adjacency)
    assert all(
        one_hop <= two_hop <= three_hop for _, one_hop, two_hop, three_hop in result
    )
    for hops, tolerance in ((1, (1, 0, 0)), (2, (0.95, 0.1, 2)), (3, (0.95, 0.1, 2))):
        prev_reachable = dict(reachable)
        for id, neighbors in adjacency.items():
            for neighbor in set(neighbors):
                reachable[id] |= prev_reachable[neighbor]
        _assert_close(
            [(row[hops], reachable[row[0]].bit_count()) for row in result], *tolerance
        )


def approx_active_users(result, data_dir):
    expected = _select(
        data_dir,
        """SELECT date_trunc('hour', event_time), count(*), count(DISTINCT user_id),
                  count(DISTINCT product_id), count(DISTINCT seller_id)
           FROM ev WHERE event_time IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    assert [row[:2] for row in sorted(result)] == [row[:2] for row in expected]
    pairs = [
        pair
        for row, ref in zip(sorted(result), expected)
        for pair in zip(row[2:], ref[2:])
    ]
    _assert_close(pairs, 1, 0.05, 1)
    assert all(estimate == 0 for estimate, exact in pairs if exact == 0)


def approx_stream_degrees(result, data_dir):
    adjacency = _ends(_read_edges(data_dir))
    assert sorted(id for id, _ in result) == sorted(adjacency)
    pairs = [(estimate, len(adjacency[id])) for id, estimate in result]
    _assert_close(pairs, 0.99, 0.05, 0)
    _assert_close(pairs, 1, 0.15, 3)


def approx_price_quantiles(result, data_dir):
    groups = _select(
        data_dir,
        f"""SELECT product_cat, action_type, list(price ORDER BY price)
            FROM ev WHERE {sql.USABLE_PRICE} GROUP BY ALL""",
    )
    prices_by_group = {
        (category, action): prices for category, action, prices in groups
    }
    assert Counter(row[:2] for row in result) == Counter(prices_by_group.keys())
    for category, action, count, *quantiles in result:
        prices = prices_by_group[category, action]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert quantile in prices
            assert bisect_left(prices, quantile) <= (probability + 0.005) * count
            assert bisect_right(prices, quantile) >= (probability - 0.005) * count


def approx_hot_products(result, data_dir):
    counts = _select(
        data_dir,
        """SELECT event_time::DATE AS day, product_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY day))::BIGINT
           FROM ev WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2""",
    )
    exact = {row[:2]: row[2:] for row in counts}
    result_keys = {row[:2] for row in result}
    assert len(result_keys) == len(result)
    assert {
        key for key, (events, total) in exact.items() if events >= 0.002 * total
    } <= result_keys
    for day, product, estimate, day_events in result:
        events, total = exact[day, product]
        assert day_events == total and events >= 0.001 * total >= abs(estimate - events)


def approx_seller_reach(result, data_dir):
    visits = _select(
        data_dir,
        """SELECT DISTINCT seller_id, event_time::DATE, user_id FROM ev
           WHERE seller_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL""",
    )
    visits_by_seller = _group_by_key(
        (seller, (day, user)) for seller, day, user in visits
    )
    assert sorted(row[:2] for row in result) == sorted({visit[:2] for visit in visits})

    def count_distinct_users(seller, last_day, days):
        first_day = last_day - timedelta(days=days - 1)
        return len(
            {
                user
                for day, user in visits_by_seller[seller]
                if first_day <= day <= last_day
            }
        )

    for column, days in ((2, 1), (3, 3), (4, 100_000)):
        pairs = [(row[column], count_distinct_users(*row[:2], days)) for row in result]
        _assert_close(pairs, 0.99, 0.05, 0)
        _assert_close(pairs, 1, 0.15, 3)


def approx_lookalike_users(result, data_dir):
    query = "SELECT user_id, product_id FROM ev WHERE user_id || product_id IS NOT NULL"
    all_item_sets = _group_by_key(_select(data_dir, query))
    item_sets = {
        user: items for user, items in all_item_sets.items() if len(items) >= 5
    }
    users_by_item = _group_by_key(
        (item, user) for user, items in item_sets.items() for item in items
    )
    exact = set()
    for user, items in item_sets.items():
        # Prefix filter: a 60% overlap must include an item from the set's less frequent half.
        prefix = sorted(items, key=lambda item: len(users_by_item[item]))[
            : len(items) // 2 + 1
        ]
        for other in {
            other for item in prefix for other in users_by_item[item] if user < other
        }:
            overlap = len(items & item_sets[other])
            union = len(items) + len(item_sets[other]) - overlap
            if 5 * overlap >= 3 * union:
                exact.add((user, other, overlap, overlap / union))
    assert len(set(result)) == len(result) and set(result) <= exact
    assert len(exact) - len(result) <= math.ceil(0.05 * len(exact))


def sample_viewer_edges(result, data_dir):
    edges_by_action = _group_by_key(
        (edge[2], edge) for edge in _select(data_dir, "FROM edges")
    )
    assert len(result) == sum(
        min(len(all_edges), 1000) for all_edges in edges_by_action.values()
    )
    for action, all_edges in edges_by_action.items():
        sample = {row[:3] for row in result if row[2] == action}
        assert sample <= all_edges and len(sample) == min(len(all_edges), 1000)
        assert {row[3] for row in result if row[2] == action} == {
            len(all_edges) / len(sample)
        }
        sample_counts = Counter(edge[1] for edge in sample)
        for product, count in Counter(edge[1] for edge in all_edges).items():
            assert (
                abs(sample_counts[product] / len(sample) - count / len(all_edges))
                <= 0.07
            )


def viewer_overview(result, data_dir):
    edges = _select(data_dir, "FROM edges")
    ids = _ends(edge[:2] for edge in edges).keys()
    nodes = {
        id: (weight, hub) for kind, weight, id, hub, *_ in result if kind == "node"
    }
    assert (
        len(nodes.keys() - {None}) <= 50 and {hub for _, hub in nodes.values()} <= ids
    )
    assert sum(weight for weight, _ in nodes.values()) == len(ids)
    weight_by_action = Counter()
    for kind, weight, _, _, source, target, action in result:
        if kind == "edge":
            assert {source, target} <= nodes.keys()
            weight_by_action[action] += weight
    assert weight_by_action == Counter(action for _, _, action in edges)


def recommend_products(result, data_dir):
    base_query = f"SELECT DISTINCT user_id, product_id FROM ev WHERE {_DATED_PAIRS} AND event_time"
    seen = _group_by_key(_select(data_dir, f"{base_query} < {_CUTOFF}"))
    holdout = set(_select(data_dir, f"{base_query} >= {_CUTOFF}"))
    popularity = Counter(product for products in seen.values() for product in products)
    recs_by_user = _group_by_key((row[0], row[1:]) for row in result)
    assert len(result) == sum(
        min(10, len(popularity) - len(products)) for products in seen.values()
    )
    for user, recs in recs_by_user.items():
        ranks, products, scores = zip(*sorted(recs))
        assert ranks == tuple(range(1, len(set(products)) + 1)) and len(ranks) <= 10
        assert all(
            product in popularity and product not in seen[user] for product in products
        )
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )

    if len(holdout) >= 1000:
        most_popular = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline = sum(
            (user, product) in holdout
            for user, products in seen.items()
            for product in [
                p for p in most_popular[: len(products) + 10] if p not in products
            ][:10]
        )
        assert (
            sum((user, product) in holdout for user, _, product, _ in result)
            >= 1.3 * baseline
        )


def purchase_propensity(result, data_dir):
    expected = _select(
        data_dir,
        f"""SELECT *, EXISTS (
                SELECT 1 FROM ev WHERE ev.user_id = t.user_id AND ev.product_id = t.product_id
                AND action_type = 'ACHAT' AND event_time BETWEEN touch AND touch + INTERVAL 24 HOUR)
            FROM (SELECT user_id, product_id, min(event_time) AS touch FROM ev
                  WHERE {_DATED_PAIRS} AND action_type IN ('AIME', 'VOUT') GROUP BY ALL) AS t
            WHERE touch >= {_CUTOFF}""",
    )
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row[4] <= 1 for row in result)
    if len(result) >= 1000:
        labels, probs = (np.array([row[column] for row in result]) for column in (3, 4))
        negative_probs = np.sort(probs[~labels])
        ranks = [
            np.searchsorted(negative_probs, probs[labels], side)
            for side in ("left", "right")
        ]
        midranks = sum(ranks) / 2
        assert midranks.mean() / len(negative_probs) >= 0.7
        assert abs(probs.mean() - labels.mean()) <= 0.03


def user_segments(result, data_dir):
    expected = _select(
        data_dir,
        """SELECT user_id, count(*) FILTER (action_type = 'AIME'),
                  count(*) FILTER (action_type = 'VOUT'), count(*) FILTER (action_type = 'ACHAT'),
                  count(DISTINCT product_id)
           FROM ev WHERE user_id IS NOT NULL GROUP BY 1""",
    )
    assert_same_rows([row[:5] for row in result], expected)
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})
    if len(result) >= 100:
        points = np.log1p([row[1:5] for row in result])
        labels = np.array([r[5] for r in result])
        assert set(labels) == set(range(5))
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assigned_distances = distances[np.arange(len(points)), labels]
        assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
        assert (
            assigned_distances.sum()
            <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
        )


def price_estimate(result, data_dir):
    products = _select(
        data_dir,
        f"""SELECT product_id, first(price ORDER BY event_time, price), min(event_time) >= {_CUTOFF}
            FROM ev WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND {sql.USABLE_PRICE}
            GROUP BY 1""",
    )
    assert_same_rows(
        [row[:2] for row in result], [row[:2] for row in products if row[2]]
    )
    assert all(0 < estimate < math.inf for _, _, estimate in result)
    if len(result) >= 50:
        median = np.median([price for _, price, is_new in products if not is_new])
        error = sum(abs(math.log(estimate / price)) for _, price, estimate in result)
        assert error <= 0.6 * sum(
            abs(math.log(median / price)) for _, price, _ in result
        )


def traffic_forecast(result, data_dir):
    events = _select(
        data_dir, "SELECT date_trunc('hour', event_time), action_type FROM ev"
    )
    actual = Counter(events)
    assert len(result) == len({row[:2] for row in result}) == 72
    assert {str(row[0].date()) for row in result} == {"2026-10-25"}
    assert all(row[2] == actual[row[:2]] and 0 <= row[3] < math.inf for row in result)
    if sum(row[2] for row in result) >= 5000:
        prior_hours = [min(result)[0] - timedelta(hours=lag + 1) for lag in range(144)]
        baseline = sum(
            abs(np.mean([actual[h, row[1]] for h in prior_hours]) - row[2])
            for row in result
        )
        assert sum(abs(row[3] - row[2]) for row in result) <= 0.5 * baseline


def infer_product_category(result, data_dir):
    products = _select(
        data_dir,
        f"""SELECT product_id,
                   first(product_cat ORDER BY n DESC, product_cat) FILTER (product_cat IS NOT NULL),
                   coalesce(min(seen) < {_CUTOFF} AND count(product_cat) > 0, false)
            FROM (SELECT product_id, product_cat, count(*) AS n, min(event_time) AS seen
                  FROM ev WHERE product_id IS NOT NULL GROUP BY ALL)
            GROUP BY 1""",
    )
    train_counts = Counter(category for _, category, is_train in products if is_train)
    assert_same_rows(
        [row[:2] for row in result], [row[:2] for row in products if not row[2]]
    )
    assert {row[2] for row in result} <= (train_counts.keys() or {None})
    labeled = [row for row in result if row[1] is not None]
    if len(labeled) >= 50:
        baseline = sum(row[1] == train_counts.most_common(1)[0][0] for row in labeled)
        assert sum(row[1] == row[2] for row in labeled) >= 2 * baseline


def vertex_embeddings(result, data_dir):
    vertices = _select(data_dir, "SELECT id, type FROM vertices")
    assert_same_rows([row[:2] for row in result], vertices)
    assert all(abs(np.linalg.norm(vector) - 1) < 1e-5 for _, _, vector in result)
    category = dict(
        _select(data_dir, "SELECT product_id, mode(product_cat) FROM ev GROUP BY 1")
    )
    products = sorted((id, vector) for id, type, vector in result if type == "product")
    if len(products) >= 1000:
        # Category is not an input to the embeddings, but nearest neighbors should often share one.
        vectors = np.array([vector for _, vector in products])
        labels = np.array([str(category[id]) for id, _ in products])
        similarity = vectors[:1000] @ vectors.T
        np.fill_diagonal(similarity, -1)
        random_baseline = sum(
            (count / len(labels)) ** 2 for count in Counter(labels).values()
        )
        assert (
            labels[similarity.argmax(axis=1)] == labels[:1000]
        ).mean() >= 3 * random_baseline


def suspicious_accounts(result, data_dir):
    accounts = _select(
        data_dir, "SELECT id, type FROM vertices WHERE type <> 'product'"
    )
    assert_same_rows([row[:2] for row in result], accounts)
    assert all(0 <= score < math.inf and reason for *_, score, reason in result)
