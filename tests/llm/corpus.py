"""Synthetic test documents and shared pure-Python reference implementations."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "spans",
    "start",
    "node",
    "size",
    "number",
    "count",
    "a.b",
)


def table(
    spark: SparkSession, rows: list, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns that may collide with internal names."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, n_words: int) -> str:
    """Generate a text of random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuwé", k=6)) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {id: {id} for id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {id: min(component) for id, component in components.items()}


def keeps_extra_columns(result: DataFrame) -> bool:
    return all(
        row[name] == "extra" for row in result.collect() for name in CONFLICTING_COLUMNS
    )


def uses_python_udf(result: DataFrame) -> bool:
    plan = result._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
