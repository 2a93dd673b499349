"""Synthetic test texts and vectors, and brute-force reference implementations."""

import random
import string
from itertools import combinations

from lendsight.sources.tables import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key row node root lines kept numbers new count start length a.b".split()
)

# Synthetic tokenizer edge cases: repeated characters, markers, special tokens and unknown characters.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "\n",
        "a",
        " a",
        "a ",
        "a  b",
        "a \n b \t",
        "x" + " " * 50 + "y z",
    ),
    *(
        "▁",
        "a▁ b ▁▁ c ▁d e",
        "<s> and </s> and <unk> <0x41> !",
        "one <|endoftext|> two it's 'll",
    ),
    *(
        "naïve café 日本語のテキスト 😀𝒳 end",
        "nul\x00 and    \x1c \x85 \r\n done",
        "ab" * 900,
    ),
]

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]


def make_documents_df(spark, rows, extra_columns=()):
    """Create a multi-partition documents DataFrame. Each extra column holds its own name."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return create_local_df(
        spark, [(*row, *extra_columns) for row in rows], schema
    ).coalesce(3)


def random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def make_near_duplicates(text, count, max_edits, seed):
    """Yield copies of ``text`` with some words dropped or replaced. Copies often share edits."""
    rng = random.Random(seed)
    for _ in range(count):
        words = text.split()
        for index in rng.sample(range(0, len(words), 3), rng.randint(1, max_edits)):
            words[index] = rng.choice(["", "xx", f"new{rng.random()}"[:12]])
        yield " ".join(filter(None, words))


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(sets, threshold_percent):
    """Map each node to its component's smallest node, linking sets that meet the Jaccard threshold."""

    def is_similar(smaller, larger):
        if 100 * len(smaller) < threshold_percent * len(larger):
            return False
        overlap = len(smaller & larger)
        return 100 * overlap >= threshold_percent * (
            len(smaller) + len(larger) - overlap
        )

    pairs = combinations(
        sorted(filter(sets.get, sets), key=lambda node: len(sets[node])), 2
    )
    return reference_components(
        sets, (pair for pair in pairs if is_similar(*map(sets.get, pair)))
    )
