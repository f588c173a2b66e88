"""Small test corpora and shared assertions. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ker mi on tu sel dra vo nik ul pe gor an ti lo ré ñu".split()

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "blanks bucket copy count digest group key language lines node number order original outcome "
    "outcome_our_digest place plan range rank survivors verdict"
).split()


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents from ``(id, text[, lang[, source]])`` rows, coalesced to three partitions."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return spark.createDataFrame(rows_with_length, DOCUMENTS_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls, blank and very long texts, duplicate rows and ids, extreme ids."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 40)
    shared_text = generate_text(rng, 30)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, None),
        (9003, " \t\r\n \n", "en", ""),
        (9004, duplicate_text, "en", "web"),
        (9004, duplicate_text, "en", "web"),
        (9004, generate_text(rng, 25), "en", None),
        (None, shared_text, None, "web"),
        (None, generate_text(rng, 20), "en", "web"),
        (None, None, None, None),
        (9005, shared_text, "xx", "ünï"),
        (9006, generate_text(rng, 40_000), "en", "web"),
        (9007, "a" * 20_000, "en", "web"),
        (9008, "x", "en", "web"),
        (-(2**63) + 1, "日本語のテキスト 😀 \x00 İß  " * 9, "ja", "web"),
        (2**63 - 2, "ab " * 500, "en", "web"),
    ]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add string columns whose names collide with intermediate columns and ``output_columns``."""
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that input columns whose names collide with intermediate columns are unchanged."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def expected_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan requires a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow", plan)
