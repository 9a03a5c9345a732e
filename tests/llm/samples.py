"""Sample documents for tests. All text is synthetic, including the malformed text."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "words row key hash identity size part block kept n_words rank code start first odd.name"
).split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_text(rng, num_words, vocab_size=5_000):
    """Generate lines of synthetic words in which every fourth word is a stop word."""
    words = [
        f"wo{rng.randrange(vocab_size)}d" if i % 4 else "the" for i in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 15]) for i in range(0, num_words, 15))


def make_edge_case_rows():
    """Generate rows with nulls in each column, empty and long texts, and duplicate rows and IDs."""
    rng = random.Random(5)
    shared_text = make_text(rng, 90)
    long_text = make_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\n\x0b",
        "one",
        "ÀB Cd",
        "a\0b a\0 \xa0 x\u2003y 😀\x85",
        "x" * 50_000,
    ]
    texts += [
        shared_text,
        shared_text.replace(" ", " \t"),
        f" {shared_text}",
        shared_text.upper(),
        f"{shared_text} more",
    ]
    texts += [
        long_text,
        f"{long_text} and an end",
        "again " * 500,
        "line one\nline one\n \n \nline one ",
    ]
    texts += [make_text(rng, num_words) for num_words in (12, 13, 49, 50, 200, 3_000)]
    langs = ["en", "en", None]
    sources = ["web", "Web", None, "ａ", "😀"]
    rows = [
        (3 * i - 9, text, langs[i % 3], sources[i % 5]) for i, text in enumerate(texts)
    ]
    rows += [rows[7], rows[7], rows[-2], (rows[7][0], make_text(rng, 70), "en", "web")]
    rows += [
        (None, shared_text, None, None),
        (None, make_text(rng, 80), "en", None),
        (None,) * 4,
    ]
    return rows + [
        (2**63 - 2, shared_text, "en", "web"),
        (-(2**63), "one", "en", "empty or not"),
    ]


def make_documents_table(rows, extra_columns=()):
    """Build a ``documents`` Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    ids, texts, langs, sources = (
        [(*row, None, None)[i] for row in rows] for i in range(4)
    )
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs, pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(
        columns
        | {name: pa.array([name] * len(rows), pa.string()) for name in extra_columns}
    )


def make_documents_df(spark, rows, extra_columns=()):
    return spark.createDataFrame(make_documents_table(list(rows), extra_columns))


def write_documents(data_dir, rows, extra_columns=()):
    pq.write_table(
        make_documents_table(rows, extra_columns), Path(data_dir, "documents.parquet")
    )
    return str(data_dir)


def read_documents(data_dir):
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(
        zip(*table.select(["doc_id", "text", "lang", "source"]).to_pydict().values())
    )


def as_multiset(rows):
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))
