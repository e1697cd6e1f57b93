"""Small test corpora. All text here, including the low-quality samples, is synthetic."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cohortlens.llm.tables import SCHEMAS
from cohortlens.llm.tokens import resolve_tokenizer_path

SYLLABLES = {
    "en": "th er an in ing tion ly re st ed wh ou".split(),
    "fi": "ka ki ko ää yy ssa lla mi nen ja va uu".split(),
    "el": "τα να πο λο γι κο με ση ρα δι ος ει".split(),
}

# Every column name the operators create, including intermediate columns.
CONFLICTING_COLUMN_NAMES = """text_hash fingerprint root node bucket mask start kept block fold perplexity threshold rate copies
    tokens slot posteriors length ids part key label slice row host folder word domain count place rows""".split()


def prose(seed, words=120, lang="en"):
    rng = random.Random(f"{seed}{lang}")
    sentences = []
    while words > 0:
        sentence_length = min(words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
            for _ in range(sentence_length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= sentence_length
    return "".join(sentences).strip()


def junk(seed, words=120, lang="en"):
    """Generate low-quality text by corrupting prose with pipes, symbols or all caps."""
    clean_words = prose(seed, words, lang).split()
    return [
        " | ".join(clean_words),
        "$$$ ".join(clean_words),
        "!! ".join(clean_words).upper(),
    ][seed % 3]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "two\twords\n",
    "ÄÖ İ ΣΑΣ 漢字 🙂\u00a0x\u2003 y\x85z",
    "a\x00b c d",
    "<|endoftext|> it's  12.5,x  <|endoftext|>.",
    "la " * 500,
    "same line\nsame line\n \n \nsame line \n",
    "x" * 20_000,
    prose(1, 40_000),
]


def create_dataframe(spark, rows, schema, num_partitions=3):
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    return create_dataframe(
        spark, [document(*row) for row in rows], SCHEMAS["documents"]
    )


def make_edge_case_rows():
    """Return rows with edge-case texts, nulls in every column, exact duplicates, an id with two texts, and extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (None, prose(2), None, None),
        (None, None, None, None),
        *[(2000, prose(3))] * 3,
        (2000, prose(4)),
        (-(2**63), prose(5), "fi", None),
        (2**63 - 1, prose(5), None, "book"),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
            if name not in df.columns
        }
    )


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()
