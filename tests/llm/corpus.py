"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th he in er an re on at nd st es ing ly wh sh ble".split(),
    "de": "sch ung keit ei ch en ü ö ß ge ver tz pf lich ach zu".split(),
    "fr": "é è eau oi que ment ier aux elle ê ç tre ou ai le vi".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest raw copies copy count first shard slot spans kept score class_id class_size "
    "n_words n_tokens words position label ids anchor block lane size key _lane _slot _lanes a.b"
).split()


def generate_text(seed, num_words=100, lang="en"):
    """Generate synthetic words that compress about as well as natural language."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text, *positions):
    """Replace the words at the given positions with words unique to this edit."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}of{'x'.join(map(str, positions))}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \t\n\r\x0b\x0c", "en"),
    (4, "one", "en"),
    (5, generate_text("twice"), "en"),
    (5, generate_text("twice"), "en"),
    (6, generate_text("one id"), None),
    (6, generate_text("two texts", lang="de"), "de"),
    (None, generate_text("no id", lang="fr"), "fr"),
    (None, None, None),
    (-7, "12 345 ... !!! \x00 ### <|>", "en"),
    (2**62, "Ünï cödé ▁ 漢字かな 😀😀 İK <s> <0x41>\r\n\r\nÜnï\n\n a\n a", "de"),
    (9, generate_text("very long", 30_000), "en"),
    (10, "a" * 20_000, "en"),
    (11, "spam " * 5_000, "en"),
]


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text[, lang]) rows, with conflicting extra columns."""
    extra_columns = {name: lit(f"extra {name}") for name in CONFLICTING_COLUMNS}
    return spark.createDataFrame(_table(rows)).coalesce(3).withColumns(extra_columns)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_documents(folder, rows):
    pq.write_table(_table(rows), f"{folder}/documents.parquet")
    return str(folder)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(sql).to_arrow_table()


def _table(rows):
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
