"""Group tickets into threads based on their ``#id`` citations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earmark.operators.components import connected_components
from earmark.operators.joins import lookup
from earmark.operators.numbering import add_row_numbers
from earmark.sources.scratch import stage


def extract_citation_edges(feedback: DataFrame) -> DataFrame:
    """Return an edge from each row's id ``a`` to every existing id ``b`` cited in its text."""
    cited_ids = F.array_distinct(F.regexp_extract_all("text", F.lit("#([0-9]+)")))
    citations = (
        feedback.filter(F.col("text").contains("#"))
        .select(F.col("id").alias("a"), F.explode(cited_ids).alias("b"))
        .withColumn("b", F.col("b").try_cast("bigint"))
    )
    return lookup(
        stage(citations), feedback.select(F.col("id").alias("b")), "b", by="a"
    )


def followup_threads(feedback: DataFrame) -> DataFrame:
    """Return each thread member with its position and the thread's minimum id and size."""
    members = connected_components(extract_citation_edges(feedback)).withColumnRenamed(
        "node", "id"
    )
    threads = members.groupBy("component").agg(
        F.min("id").alias("thread_id"), F.count("*").alias("thread_size")
    )
    thread_members = lookup(members, stage(threads), "component", by="id").drop(
        "component"
    )
    timestamped = thread_members.join(feedback.select("id", "created_at"), "id")
    numbered = add_row_numbers(
        timestamped, order=["created_at", "id"], group=["thread_id"]
    )
    return numbered.select("id", "thread_id", "thread_size", "position")
