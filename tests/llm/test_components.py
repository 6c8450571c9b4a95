from random import Random

from hitloom.llm.components import find_component_roots
from tests.llm.brute_force import component_ids


def test_root_is_smallest_node_in_chains_stars_and_cycles(spark):
    rng = Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((130, leaf) for leaf in range(100, 160)),
        (170, 170),
        (171, 172),
        (172, 171),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    roots = dict(
        find_component_roots(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == {
        node: root
        for node, root in enumerate(component_ids(range(300), edges))
        if node != root
    }
