"""Helpers for generating synthetic text and small test tables."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
}
SYLLABLES = {
    "aa": "th er on an re ing tion sh ly ed wh ou".split(),
    "bb": "sch ung keit ei ü ß ach ge ver zu pf ö".split(),
    "cc": "ción ñ ll rr ado que os ía ez mi ga ó".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 !!",
    "Ünï çödé 日本語 😀",
    "a\0b",
    "\n\n\n",
]


def words(seed, word_count, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(word_count)
    ]


def generate_text(seed, word_count, lang="aa"):
    return " ".join(words(seed, word_count, lang))


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_tables(data_dir, **tables):
    """Write lists of tuples as Parquet tables; missing trailing values are null."""
    for table_name, rows in tables.items():
        records = [
            dict(zip(SCHEMAS[table_name].names, row, strict=False)) for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[table_name]),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_texts_df(spark, texts):
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table, "doc_id long, text string").coalesce(2)


def collect_by_id(df, id_column="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
