"""Texts that hold exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json(df: DataFrame, text: str | Column, name: str, *carried: str) -> DataFrame:
    """``carried`` and ``name``: the VARIANT in ``text``, or NULL unless it is one JSON value.

    The parser stops behind the first value, so the text is parsed as the first element of a
    list whose last element must follow it.  explode(array(...)) is a barrier: Catalyst cannot
    copy the parse into later projections or filters, so each text is parsed exactly once.
    """
    column = F.col(text) if isinstance(text, str) else text
    listed = df.select(*carried, F.explode(F.array(F.try_parse_json(
        F.concat(F.lit("["), column, F.lit(',"end"]'))))).alias("_list"))
    alone = (F.try_variant_get("_list", "$[1]", "string") == "end") & F.try_variant_get("_list", "$[2]", "variant").isNull()
    return listed.select(*carried, F.explode(F.array(
        F.when(alone, F.try_variant_get("_list", "$[0]", "variant")))).alias(name))
