"""Small test corpora. All text is synthetic, including the credentials."""

import random

from hopweave.llm.stop_words import STOP_WORDS

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    *(
        "document",
        "block",
        "size",
        "words",
        "position",
        "row",
        "kept",
        "weight",
        "cell",
        "profile",
    ),
    *(
        "measures",
        "failures",
        "secrets",
        "lm",
        "detections",
        "n_words",
        "score",
        "rank",
        "odd name.x",
    ),
)

_FUNCTION_WORDS = sorted(STOP_WORDS)[:30]
_SYLLABLES = ("ba", "ké", "lo", "mi", "nu", "ra", "ßo", "ti", "ve", "zu", "sha", "pre")


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words and function words, with occasional line breaks."""
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 1, 1])[0])
    return "".join(words).strip()


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly selected words with placeholder tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text, source) rows covering nulls, empty and long texts, and duplicate texts and rows."""
    shared_passage = generate_prose("shared", 60)
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "a"),
        (4, "One", ""),
        (5, "oNE", "b"),
        (6, "É é non-breaking em \x00nul \x1cseparator 😀😀 K İ", "é"),
        (7, generate_prose(7, 30_000), "a"),
        (8, "again " * 500, "b"),
        (
            9,
            f"{generate_prose(9, 80)} {shared_passage}\nReleased under the MIT License.",
            "b",
        ),
        (
            10,
            f'{shared_passage} é token = "0f1e2d3c4b5a69788796a5b4c3d2e1f0" {generate_prose(10, 90)}',
            None,
        ),
        (11, generate_prose(11, 200), "B"),
        (11, generate_prose(11, 200), "B"),
        (11, generate_prose(12, 70), "a"),
        (None, generate_prose(11, 200), "a"),
        (None, generate_prose(13, 70), None),
        (None, None, None),
        (-(2**40), replace_random_words(generate_prose(11, 200), 0, 1), "b"),
        (2**62, "line one\nline one\n\n\nline one\r\n \n \nlast", "b"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (row[0], row[1], None, (*row, "web")[2], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA)


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def by_id(df, column):
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
