"""Fill-in-middle training texts: the middle of a document moves behind its suffix.

A text is a run of units, code points by default. Their number comes from counting matches. Two cuts
then make a pattern for each row, in which possessive counted groups take exactly the prefix and the
middle, and the same match writes the parts in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODE_POINT = "."
MARKER = "<[PSM]>"
_COUNT_BY = 4096

#: Where the parts go: prefix, middle and suffix are groups 1, 2 and 3.
_ORDERS = {"psm": "<P>$1<S>$3<M>$2", "spm": "<S>$3<P>$1<M>$2"}


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """Number of units in a text.

    Counting matches keeps every match in memory, so thousands are matched at once and only what
    they leave over is counted one by one.
    """
    many = F.lit(f"(?s){unit}{{{_COUNT_BY}}}+")
    rest = F.regexp_replace(text, many, F.lit(""))
    return F.regexp_count(text, many).cast("long") * _COUNT_BY + F.regexp_count(rest, F.lit(f"(?s){unit}"))


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, unit: str = CODE_POINT
) -> DataFrame:
    """``doc_id, n, form, prefix_units, middle_units, output`` for each row of ``docs(doc_id, text)``.

    Cuts and form depend on ``seed`` and ``doc_id`` only, so reruns agree. ``plain_percent`` of the
    texts stay as they are (form ``plain``), as do empty ones and those that already hold a marker
    ``<P>``, ``<S>`` or ``<M>``; a null text counts as empty and a null id as an empty one. Of the
    others, ``spm_percent`` start with the suffix and the rest with the prefix (``psm``). ``unit`` is
    one regular-expression atom whose matches cover a text without gaps. Other columns play no part.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.sha2(key.cast("binary"), 256).alias("digest"))
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = rows.select("doc_id", "text", count_units(F.col("text"), unit).alias("n"), *[d.alias(f"h{i}") for i, d in enumerate(draws, 1)])
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    plain = (F.col("text") == "") | F.col("text").rlike(MARKER) | (F.col("h3") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.concat(F.lit(rf"(?s)\A({unit}{{"), "a", F.lit(rf"}}+)({unit}{{"), F.col("b") - F.col("a"), F.lit("}+)(.*+)"))
    order = F.when(F.col("form") == "spm", _ORDERS["spm"]).otherwise(_ORDERS["psm"])
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(moved, F.col("a")).alias("prefix_units"),
        F.when(moved, F.col("b") - F.col("a")).alias("middle_units"),
        F.when(moved, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The document a training text was made of. No part holds a marker, so they separate the parts."""
    parts = F.split(output, MARKER, -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
