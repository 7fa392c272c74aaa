"""Small test corpora. All texts, including the insults, are synthetic."""

import random

from kitchenscope.sources.files import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key fingerprint count cut ids document origin ticket size label features page site html"
    " leader component leads place line"
).split()

_SYLLABLES = "ba ke di mo ru sha lin tor ven qui zo pha gre nul".split()
_FUNCTION_WORDS = "the of and a to in is it".split()


def generate_prose(seed, num_words=80, words_per_line=40):
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng, parts = random.Random(seed), []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        ends_line = position % words_per_line == 0 or position == num_words
        parts.append(
            word + (".\n" if ends_line else ". " if position % 10 == 0 else " ")
        )
    return "".join(parts).strip()


def documents(spark, texts):
    """Create a document DataFrame from the texts, with `doc_id` starting at 0."""
    return create_small_dataframe(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, generate_prose(1), "a"),
    (1, generate_prose(1), "a"),
    (1, generate_prose(2), "b"),
    (2, generate_prose(1), None),
    (3, None, "a"),
    (4, "", "a"),
    (5, " \n\t\r\n", None),
    (6, "\0\U0001f35c é  x", "b"),
    (7, generate_prose(7, 40_000, 40_000), "b"),
    (None, generate_prose(8), "a"),
    (None, None, None),
]


def create_edge_case_documents(spark):
    """Create a DataFrame of edge-case documents.

    Covers nulls, empty and very long texts, duplicate IDs and rows, and conflicting or dotted
    column names.
    """
    df = create_small_dataframe(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA)
    return df.selectExpr(
        "*", *(f"'kept' AS {name}" for name in [*CONFLICTING_COLUMNS, "`a.b`"])
    )


def reference_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for src in nodes:
        for dst in nodes:
            if (
                src < dst
                and components[src] is not components[dst]
                and has_edge(src, dst)
            ):
                merged = components[src] | components[dst]
                components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def get_sorted_ids(rows):
    """Return the first field of each row in a deterministic order."""
    return sorted((row[0] for row in rows), key=repr)
