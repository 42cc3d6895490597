"""Small test corpora. All text is synthetic, including the low-quality and edge-case samples."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermart.llm.languages import PROSE_PROFILES
from ledgermart.operators.staging import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "ÉCOLE École école İstanbul ß",
    "no\u00a0break\u2003em\x85next\x1cfile space",
    "😀 😀😀 漢字 \x00 nul",
    "  padded   unevenly \n\n line\r\nend.  ",
    "same line\nsame line\n\n\nsame line\n \n ",
    "a b c d e a b c d e a b c d e f",
    "<|endoftext|> it's #1 & we'll pay $5.00, <b>100%</b> | *",
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "a b id key row size count copies rank first label length offset number features fingerprint "
    "component_id content position score kept matches keys host path rule shard slot target rate"
).split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(word_count, seed, language="en"):
    """Generate sentences of random words, with function words at their typical frequencies."""
    rng = random.Random(seed)
    term_shares = PROSE_PROFILES[language].term_shares
    sampled_terms = rng.choices(
        [*term_shares, None],
        [*term_shares.values(), 1 - sum(term_shares.values())],
        k=word_count,
    )
    terms = [
        term or "".join(rng.choices("aeinorstl", k=rng.randint(3, 8)))
        for term in sampled_terms
    ]
    sentences = (
        " ".join(terms[i : i + 11]).capitalize() for i in range(0, word_count, 11)
    )
    return ". ".join(sentences) + "."


def generate_junk(word_count, seed):
    """Generate all-caps text, symbol noise, a keyword list or a repeated word, based on `seed`."""
    terms = words(generate_prose(word_count, seed))
    return [
        " ".join(f"{term.upper()}!!" for term in terms),
        " ".join(f"{term}###" for term in terms),
        " | ".join(term for term in terms if len(term) > 4),
        " ".join([terms[1]] * word_count),
    ][seed % 4]


def table(spark, rows, schema):
    """Create a staged DataFrame so that query plans match those of file-based input."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    local_df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )
    return stage(local_df.coalesce(2))


def documents(spark, texts, ids=None):
    """Create a document DataFrame, cycling through languages and sources, including null."""
    rows = [
        (doc_id, text, ("en", "de", None)[i % 3], ("web", "books", "news", None)[i % 4])
        for i, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
