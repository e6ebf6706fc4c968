"""Synthetic documents and pure-Python reference implementations shared across tests."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import xxhash

from pressvault.operators.skew import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from pressvault.sources.tables import create_literal_df
from tests.support import assert_same_rows, collect_rows

# Force small tables through the code paths used for large, skewed tables.
SKEW_CONF = {
    BROADCAST_ROWS_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row owner tag spans cut verdict size start serial origin draw repeats fingerprint place tree vector".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünïcödé   日本語 🙂 ǅ İ ΟΔΟΣ é \x1c\x00",
    "a" * 3000,
    "ab " * 700,
]


def generate_text(seed, word_count):
    """Generate seeded random text with no long repeated substrings."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(word_count)
    )
    return " ".join(words)


def table(spark, schema, rows):
    """Create a DataFrame from tuples, adding any `CONFLICTING_COLUMN_NAMES` not already in the schema."""
    extra_columns = {
        name: "string" for name in CONFLICTING_COLUMN_NAMES if name not in schema
    }
    return create_literal_df(
        spark,
        schema | extra_columns,
        (dict(zip([*schema, *extra_columns], [*row, *extra_columns])) for row in rows),
    )


def documents(spark, texts, ids=None):
    return table(
        spark,
        {"doc_id": "bigint", "text": "string"},
        zip(ids or range(len(texts)), texts),
    )


def assert_matches_sql(result_df, query, data_dir, table_name):
    """Assert that a DataFrame matches a DuckDB query over a Parquet table in `data_dir`, and return the row count."""
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        cursor = connection.execute(query)
        assert result_df.columns == [column for column, *_ in cursor.description]
        expected = [dict(zip(result_df.columns, row)) for row in cursor.fetchall()]
    assert_same_rows(collect_rows(result_df), expected, result_df.columns)
    return len(expected)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[left] != roots[right] for left, right in edges):
        for left, right in edges:
            roots[left] = roots[right] = min(roots[left], roots[right])
    return roots


def cluster_by_simhash(fingerprints, max_distance=4):
    """Cluster fingerprints, keyed by id, by Hamming distance and map each id to the smallest id in its cluster."""
    pairs = [(a, b) for a in fingerprints for b in fingerprints if a < b]
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def find_repeated_ranges(texts, length):
    """Return each text's maximal byte ranges covered by `length`-byte substrings that repeat anywhere in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[n : n + length] for n in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    ranges = []
    for text_windows in windows:
        covered = bytearray(len(text_windows) + length)
        for start, window in enumerate(text_windows):
            if counts[window] > 1:
                covered[start : start + length] = b"x" * length
        ranges.append([match.span() for match in re.finditer(b"x+", covered)])
    return ranges


def slice_outside_ranges(text, ranges):
    """Return the byte segments of a text that lie outside the given ranges."""
    boundaries = [0, *(offset for span in ranges for offset in span), None]
    return [
        (text or "").encode()[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def runs_of(row):
    return [(span["start"], span["stop"]) for span in row["removed_spans"]]
