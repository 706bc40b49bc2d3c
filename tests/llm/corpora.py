"""Small test corpora. All text is synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "text_key",
    "start",
    "size",
    "draw",
    "lines",
    "n_words",
    "component",
    "kept",
)
WIDE_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "Mi", "né", "su", "ta", "vo", "ßi", "re", "du"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, duplicates, and unusual characters.

    The duplicates include passages, IDs and entire rows.
    """
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n\v\f\r "),
        (8, "one"),
        (9, f"{generate_text(3, 40)}\n{passage}\n{generate_text(4, 15)}"),
        (3, f"{generate_text(5, 20)}\n \t{passage}\r\n"),
        (-4, f"{passage.upper()}\n{generate_text(6, 50)}"),
        (None, f"{passage}\n{generate_text(7, 45)}"),
        (None, generate_text(7, 45)),
        (None, None),
        (11, generate_text(8, 70)),
        (11, generate_text(8, 70)),
        (11, f"{generate_text(9, 70)}\n{generate_text(8, 70)}"),
        (12, "ha " * 300),
        (13, "=" * 1000),
        (14, "=" * 101),
        (15, "😀 É\0ß 漢字\x1c \u0085" * 40),
        (2**40, long_text),
        (16, f"{long_text[90_000:91_000]} {generate_text(10, 10)}"),
        (17, long_text.replace("kalo ", "loka ", 3)),
    ]


def add_extra_columns(rows: list[tuple]) -> list[tuple]:
    """Append a source and values for ``CONFLICTING_COLUMNS`` to each row."""
    sources = ["web", None, "books"]
    return [
        (*row, sources[len(row[1] or "") % 3], *CONFLICTING_COLUMNS) for row in rows
    ]
