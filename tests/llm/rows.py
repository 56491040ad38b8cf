"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark: SparkSession, texts: list[str | None], source: str | None = "s") -> DataFrame:
    """A documents table whose ids count up from 0."""
    return spark.createDataFrame([(i, t, None, source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int, vocabulary: int = 300) -> str:
    """Invented words with invented frequencies."""
    rng = random.Random(seed)
    return " ".join(f"w{min(rng.randrange(vocabulary), rng.randrange(vocabulary))}é" for _ in range(n))


#: Null, empty, blank, one word, other white space, a repeated row and a word list.
ODD_TEXTS = [None, "", " \n\t ", "One", "No break space here", "One", "a a a a a a a a\n\na a a a a a a a\r\n", "ÄÖ ß\x0bß \x0c."]
