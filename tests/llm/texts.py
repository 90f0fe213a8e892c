"""Synthetic text generators and DataFrame helpers for tests."""

import random

from connsift.sources.tables import create_small_dataframe

DOC_SCHEMA = "doc_id long, text string"


def generate_words(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    return " ".join(generate_words(seed, num_words, alphabet))


def create_documents_df(spark, texts):
    """Create a three-partition DataFrame of documents with sequential IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), DOC_SCHEMA).repartition(3)


def collect_sorted(df) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def brute_force_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[src], components[src]))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
