"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.helpers import create_df

# Extra columns whose names collide with the operators' intermediate and output columns.
CLASHING_COLUMN_NAMES = (
    "row doc_key text_hash codes data digest start ids group draw words lines secrets removed"
    " rest new_text stays repeat n_words kept quality score found coded component_id"
).split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `odd.name` string, "
SCHEMA += ", ".join(f"`{name}` string" for name in CLASHING_COLUMN_NAMES)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es or ing tion ly".split(),
    "de": "en er ch ge ein sch ung keit lich ver zu ü ä ß pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ро пр ый ще жи чё".split(),
}


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def perturb_text(text: str, edit_interval: int, seed=0) -> str:
    """Substitute, insert or delete one word in each chunk of ``edit_interval`` words."""
    rng = random.Random(seed)
    words = text.split()
    result = []
    for start in range(0, len(words), edit_interval):
        chunk = words[start : start + edit_interval]
        pos = rng.randrange(len(chunk))
        new_word = f"edit{rng.randrange(10**6)}"
        chunk[pos : pos + 1] = rng.choice([[new_word], [new_word, chunk[pos]], []])
        result += chunk
    return " ".join(result)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = split_lowercase_words(text)
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    return {tuple(words[start : start + width]) for start in range(n_shingles)}


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs with nulls, duplicates, ties, unusual characters and extreme lengths."""
    shared_passage = generate_text("shared", 120)
    duplicate_text = generate_text("twice", 90)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, "1234 5678 ### ..."),
        (7, f"{generate_text(7, 200)}\n{shared_passage}"),
        (8, f"  {shared_passage} {generate_text(8, 300)}\n"),
        (9, duplicate_text),
        (9, duplicate_text),
        (10, duplicate_text),
        (11, generate_text("one id", 70)),
        (11, generate_text("two texts", 80)),
        (None, generate_text("no id", 100)),
        (None, f"{generate_text('no id either', 150)} {shared_passage}"),
        (None, None),
        (
            -(2**62),
            "Ünï\x00çødé 😀 a\N{NO-BREAK SPACE} b\N{IDEOGRAPHIC SPACE} 漢字  é \x1c \x85\n",
        ),
        (2**62, generate_text("long", 60_000)),
        (12, "again " * 3_000),
        (13, "x" * 200_000),
    ]


def documents(spark, texts, lang: str | None = "en"):
    """Create a multi-partition documents DataFrame that includes nulls and clashing column names."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None if doc_id is None else lang,
            "n_chars": None if text is None else len(text),
            "odd.name": "dotted",
            **{name: f"own {name}" for name in CLASHING_COLUMN_NAMES},
        }
        for doc_id, text in texts
    ]
    return create_df(spark, rows, SCHEMA).repartition(3)


def read_stored_texts(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
