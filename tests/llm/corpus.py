"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "ka lo mi ra tu ne so pi".split(),
    "bb": "zür gch ärg wyx qöv bsch".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "  Leading and TRAILING blanks \n",
    "it's they're 'll I'D don’t''s a.'s",
    "e\u0301 \u0301x İstanbul ΣΊΣΥΦΟΣ ǅ ß ﬁ 한글 \u1112\u1161\u11ab a=\u0338",
    "no\u00a0break \u2003 em\u3000 wide\u0085 \x1c\x00 \u200b zero  \u00a0 x",
    "日本語のテキスト。😀👩\u200d👩\u200d👧 ١٢٣ ½ 12345.678 हिन्दी भाषा",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext| <|endoftext|><|endoftext|>",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! hahahahahahaha ........\n\n\n  x",
]


def generate_words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    """Generate `count` words of one to four random syllables each."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def create_text_df(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Create a three-partition DataFrame of zero-based `doc_id` and `text`. Word lists are joined with spaces."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    return create_df(
        spark, "doc_id long, text string", enumerate(joined_texts)
    ).repartition(3)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, table: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return pa.table(connection.sql(sql))
