"""Small test corpora that cover edge cases. All text is synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

SCHEMA = "doc_id long, text string"
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "row_id",
    "id",
    "input_0",
    "input_1",
    "row",
    "words",
    "tokens",
    "a.b`c",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ré", "ßu", "tan", "Ve", "ño", "xi", "pu", "語"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def edge_case_texts() -> list[str | None]:
    return [
        None,
        None,
        "",
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        " one\n",
        "É two",
        "é two",
        "no\u00a0break\u2003here \x85 \x1c",
        "nul\x00byte \x00" * 40,
        "\x00" * 300,
        "a" * 700,
        "echo " * 300,
        "😀" * 90,
        "it's  they'll've. , .,x <|endoftext|> a\n\n b \u3000 c\u3000 d  é",
        "x" * 300 + "y " + "x" * 300 + "z",
    ]


def mixed_corpus(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate ``(doc_id, text)`` rows for deduplication tests.

    Includes exact and near duplicates, shared passages, edge-case texts, one very long document,
    and null and duplicate IDs.
    """
    rng = random.Random(seed)
    texts = edge_case_texts() + [
        random_text(rng, rng.randint(1, 200)) for _ in range(30)
    ]
    for original in texts[-12:]:
        for _ in range(rng.randint(1, 4)):
            texts.append(apply_random_edits(rng, f"{original} end", rng.randint(0, 6)))
    for length in (20, 25, 34, 35, 36, 60):
        passage = random_text(rng, length)
        texts += [
            f"{random_text(rng, rng.randint(0, 45))} {passage} {random_text(rng, rng.randint(0, 9))}".strip()
            for _ in range(rng.randint(2, 12))
        ]
    texts.append(texts[-1].replace(" ", " \n\t"))
    texts.append(
        f"{random_text(rng, 20_000)} {passage} {random_text(rng, 20_000)} {passage}"
    )
    rng.shuffle(texts)
    duplicate = random_text(rng, 80)
    return [
        *enumerate(texts),
        (900, duplicate),
        (900, duplicate),
        (None, duplicate),
        (None, random_text(rng, 60)),
    ]


def table(spark, rows, partitions: int = 3):
    """Create a DataFrame with each row's index in ``place`` and in every conflicting column."""
    schema = ", ".join(
        [
            SCHEMA,
            "place int",
            *(f"`{c.replace('`', '``')}` int" for c in CONFLICTING_COLUMN_NAMES),
        ]
    )
    indexed_rows = [
        (*row, *[index] * (1 + len(CONFLICTING_COLUMN_NAMES)))
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(indexed_rows, partitions), schema
    )


def collect_in_input_order(result_df, n_rows: int) -> list[dict]:
    """Collect a result derived from ``table``, sorted in input order.

    Asserts that each input row appears exactly once with its conflicting columns unchanged.
    """
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["place"])
    assert [row["place"] for row in rows] == list(range(n_rows))
    assert all(
        row[name] == row["place"] for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    return rows
