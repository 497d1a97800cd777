"""Helpers for building small synthetic test corpora."""

import random

from starshelf.sources.tables import create_local_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ren", "sa", "vo", "ni"],
    "bb": ["sch", "ü", "berg", "ach", "tz", "heit", "öl", "pf"],
    "cc": ["при", "ве", "том", "да", "ско", "лю", "жи", "на"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "two words",
    "\0\0\0",
    "İ ẞ Σας 😀 e\u0301 \u00a0\u2003 中文",
    "12 + 34",
]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def documents(spark, texts, ids=None):
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions. IDs default to a sequence from 0."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_by_id(df, id_col="doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def min_node_by_component(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, with edges defined by ``has_edge(a, b)``."""
    component_ids = {}
    for root in sorted(nodes):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, root))
            frontier += neighbors
    return component_ids
