"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne su ta ver ön ción eau sh br und ing er an".split()
_COMMON_WORDS = "the of and to in is that with".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate one line of synthetic words, deterministic for a given seed."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.25 else synthetic_word

    return " ".join(generate_word() for _ in range(num_words))


def replace_words(text: str, *positions: int, replacement: str = "changed") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        replacement if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "word",
    "  Two  WORDS ",
    "?!... -- {}",
    "nul\0byte and\x1funit\x85next\xa0no-break wide",
    "İstanbul ΟΔΟΣ Straße é ́x 😀𠀀 漢字かな交じり文",
    "it's 12,345.60 <|endoftext|> ~ a~ <s> ##ing",
    "a" * 3000,
    " " * 70 + "indented",
    "same same same same same same same",
    generate_text("long", 30_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with IDs, plus duplicate rows, duplicate IDs and null IDs."""
    duplicate_row = (100, generate_text("twice", 70))
    id_edge_cases = [
        (100, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-5, "below"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), duplicate_row, duplicate_row, *id_edge_cases]


def _table(rows: Iterable[tuple], id_col: str) -> pa.Table:
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs."""
    return spark.createDataFrame(_table(rows, id_col)).repartition(3)


def write_corpus(
    corpus_dir: object, documents: Iterable[tuple], benchmark: Iterable[tuple] = ()
) -> str:
    """Write (id, text) pairs as the corpus Parquet tables and return their directory."""
    pq.write_table(_table(documents, "doc_id"), f"{corpus_dir}/documents.parquet")
    pq.write_table(_table(benchmark, "item_id"), f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def read_sample_rows(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a table as tuples."""
    return [
        tuple(row.values())[:2]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return all rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_only_native_operators(df: DataFrame) -> bool:
    """Return whether the physical plan uses only built-in Spark operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
