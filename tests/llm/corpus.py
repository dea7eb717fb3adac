"""Synthetic text data for the tests."""

import random
import string

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key kept signals n_words class_id node is_keeper item_id length group size".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "a\x00b c\x00",
    "tab\tand\u00a0no-break\u2003 spaces \u3000 here\u0085 too",
    "emoji 😀😀 and 𝒜 astral, ß and İ",
    "\n\nlines\r\n\r\nlines\r\nlines\n\n\n  indented  \n",
    "it's I'll 'sup don't #1 ## 3.14 a1b2 <|endoftext|>\n\n<|endoftext|> x<y",
    "x" * 3000 + " " + "x" * 3000,
]


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words, nearly all of them unique."""
    rng = random.Random(seed)
    words = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_conflicting_columns(df):
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS`` missing from ``df``."""
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the rows as plain tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
