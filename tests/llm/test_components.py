"""Connected components: right for any graph, without rounds that change nothing."""

import random

from logsluice.llm import components


def _found(spark, links):
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    return sorted((r["node"], r["component"]) for r in rows)


def test_components_equal_a_search_through_the_graph(spark):
    rng = random.Random(5)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(35)] + [(100 + i, 101 + i) for i in range(9)]
    lowest = {node: node for link in links for node in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    assert _found(spark, links) == sorted((node, low) for node, low in lowest.items() if node != low)


def test_links_to_the_lowest_node_are_written_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda table, name, store=components.stored: written.append(name) or store(table, name))
    assert _found(spark, [(2, 1), (1, 3), (7, 7), (9, 8)]) == [(2, 1), (3, 1), (9, 8)]
    assert written == ["links"]
