"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from carestrata.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ung ein ber keit ü ö zu lich ge".split(),
    "el": "κα λο με ρα σο φι τη ον".split(),
}

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = """block place row doc found others score strength fingerprint bucket root stays group point count
n_words n_hit contaminated token_ids classes payload digest position prefix content _salt _maybe _word
lot serial node parent depth size key range edge mask part first_id matches licenses""".split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words=120, lang="en"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.08) for word in words)


@cache
def huge_text():
    """Return about 3 MB of generated text."""
    return generate_text("huge", 500_000)


def edge_case_texts():
    """Return null, blank, tiny, very long, whitespace-free, repetitive and non-ASCII texts."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "One",
        "Two  WORDS\n",
        "12 345 !!!",
        "Ünï\u00a0CÖDÉ \x1c \u2003 İ ß 😀 中文 \x00 end\x85",
        "x" * 30_000,
        "la " * 500,
        "a line\n \na line\r\na line\n\nlast",
        generate_text("long", 30_000),
    ]


def edge_case_rows():
    """Return `(doc_id, text)` rows with edge-case texts, duplicate texts, rows and ids, and null and extreme ids."""
    rows = [
        *enumerate(edge_case_texts(), 1000),
        (-5, generate_text("shared")),
        (2**62, generate_text("shared")),
    ]
    return (
        rows
        + [(2000, generate_text("twice"))] * 2
        + [
            (2000, generate_text("same id")),
            (None, generate_text("no id")),
            (None, None),
        ]
    )


def documents(spark, rows, clashing=False):
    """Create a DataFrame from `(doc_id, text)` or longer tuples, adding `COLLIDING_COLUMNS` if `clashing` is set."""
    docs = create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return with_colliding_columns(docs) if clashing else docs


def with_colliding_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*COLLIDING_COLUMNS, "with.dot"])
    )


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_parquet_table(output_dir, name, rows, **column_types):
    columns = [
        pa.array([row[i] for row in rows], dtype)
        for i, dtype in enumerate(column_types.values())
    ]
    pq.write_table(
        pa.table(columns, list(column_types)), f"{output_dir}/{name}.parquet"
    )


def words_of(text, lower=False, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(
        pattern, (text or "").translate(_ASCII_LOWERCASE_MAP if lower else {})
    )
