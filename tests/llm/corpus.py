"""Helpers for generating synthetic text and small test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from sensorferry.llm.tables import SCHEMAS
from sensorferry.sources.tables import table_location
from tests.helpers import create_df

SYLLABLES = {
    "aa": "ka ki ku ta to mi na no ra shi".split(),
    "bb": "sch ung ein ber keit ver ü ach pf lich".split(),
    "cc": "é eau oi ment ç tion aux elle que è".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """_key _cell _digest _fields _rank _index _root _count _spans _host _wrapper _earlier
    _offset key cell digest node size count hash spans host part weight score a.b""".split()


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def create_corpus_df(spark, table_name, rows):
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return create_df(spark, schema, (dict(zip(schema.names, row)) for row in rows))


def documents(spark, texts):
    return create_corpus_df(spark, "documents", enumerate(texts))


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result_df, replaced=()):
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in {*CONFLICTING_COLUMNS} - {*replaced}
    )


def stored_rows(tables_dir, table_name):
    return pq.read_table(table_location(tables_dir, table_name)).to_pylist()


def edit_distance(pattern, text, match_substring):
    """Return the Levenshtein distance from a pattern to a text, or to its best-matching substring."""
    costs = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs) if match_substring else costs[-1]


def add_typos(rng, text, num_edits, letters="xyz"):
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        letter = rng.choice(letters)
        text = (
            text[:position]
            + rng.choice(["", letter, letter + text[position]])
            + text[position + 1 :]
        )
    return text
