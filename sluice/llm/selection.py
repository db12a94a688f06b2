"""Applying decisions about documents to the documents themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_documents(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``doc_id``, ``kept``) keep, with all their columns.

    The usually few dropped ids are taken out by an anti-join. If ids repeat or are null, rows that agree in
    id and text are one document and one of them stays; a null id is never dropped by a decision.
    """
    dropped = decisions.where("not kept and doc_id is not null").select(F.col("doc_id").alias(id_col)).distinct()
    left = docs.join(dropped, id_col, "left_anti").select(docs.columns)
    twice = decisions.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    return left if twice.isEmpty() else left.dropDuplicates([id_col, text_col])
