"""Small tables that the tests build. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string, bucket string, row int"


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(words)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text) or (doc_id, text, source), with further columns whose names may clash."""
    full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, 1, "x", None, None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


#: Null and empty texts, white space only, a null id, a repeated row and a single word.
ODD = [(90, None), (91, ""), (92, " \n\t"), (None, "alone here"), (93, "again and again"), (93, "again and again"), (94, "word")]
