"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *"group key size row member copy repeat piece score label features terms tokens".split(),
    *"fingerprint weight point counts total target number part n_words".split(),
    "odd.`name`",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words=120, alphabet=string.ascii_lowercase):
    """Generate lines of text from a fixed 2,000-word vocabulary with Zipf-like frequencies."""
    rng = random.Random(seed)

    def sample_word():
        word_rng = random.Random(int(2_000 ** rng.random()))
        return "".join(word_rng.choices(alphabet, k=word_rng.randint(2, 8)))

    return "".join(
        sample_word() + ("\n" if n % 25 == 24 else " ") for n in range(num_words)
    ).strip()


LONG_TEXT = generate_text("long", 70_000)

# Covers nulls in every column, blank and very long texts, special characters, duplicate texts
# and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c ", "en", None),
    (4, "Word", "en", "b"),
    (5, "ÉCOLE Straße\xa0😀 İ \x00 a b  <|endoftext|> it's\r\n", None, None),
    (6, LONG_TEXT, "en", "b"),
    (7, generate_text(7), "en", "a"),
    (7, generate_text(7), "en", "a"),
    (-8, generate_text(7), "en", "c"),
    (None, generate_text(9), "en", "c"),
    (10, "12345 !!!", "en", "c"),
]


def make_documents(spark, rows):
    """Build a documents DataFrame with extra columns, defaulting any omitted lang and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_clashing_columns(table(spark, DOCUMENT_SCHEMA, padded_rows))


def with_clashing_columns(df):
    extra_cols = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CLASHING_COLUMNS
    )
    return df.selectExpr("*", *extra_cols)


def read_input_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df):
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
