"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from chronowave.sources.tables import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña él öz".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "row_id row_tag document version id group score label terms spans found start a.b".split()


def generate_words(seed, n_words):
    """Return a list of synthetic words that is deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def text(seed, n_words):
    return " ".join(generate_words(seed, n_words))


def make_documents_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, text string")


def make_documents_from_texts(spark, texts):
    return make_documents_df(spark, list(enumerate(texts)))


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: lit(None if len(name) % 2 else name) for name in _CONFLICTING_COLUMNS}
    )


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, text("twice", 60)),
    (5, text("twice", 60)),
    (6, text("first version", 40)),
    (6, text("second version", 45)),
    (None, text("no id", 50)),
    (None, None),
    (-(2**63), "x" * 30_000),
    (2**63 - 1, text("long", 30_000)),
    (7, "😀 \x00   ​ İstanbul ǅ 中文。テスト"),
]
