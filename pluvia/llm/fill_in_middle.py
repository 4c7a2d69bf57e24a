"""Fill-in-the-middle examples: texts cut at two line ends, with the middle moved to the end.

A model trained on them learns to write what belongs between two given parts.  The cuts and
the form follow from a hash of the document's id, so every run gives the same examples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = r"[^\n]*+\n|[^\n]++"
MARKS = ("<P>", "<S>", "<M>")


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, unit: str = LINE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One example for every row: ``doc_id, n, form, prefix, middle, suffix, output``.

    ``n`` is the number of units (lines, unless another pattern is given) in the whole text.
    ``rate`` percent of the texts are rearranged, of which ``suffix_first`` percent have the form
    ``spm`` (``<S>`` suffix ``<P>`` prefix ``<M>`` middle) and the others ``psm`` (``<P>`` prefix
    ``<S>`` suffix ``<M>`` middle).  The rest is ``plain``: the text itself, without parts.  So
    are empty texts and those that hold one of the marks, from which no text could be rebuilt.
    A null text counts as empty, and a null id is hashed as an empty one.  Rows with a repeated
    id give one example each, and other columns are ignored.

    A pattern made for the row, with possessive groups of as many units as each part has, takes
    the text apart in a single match without backtracking, whatever the text's length.
    """
    text, digest = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    hashes = [F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.sha2(digest, 256).alias("_digest"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(unit)).cast("long"))
    cuts = [hashes[i] % (F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("text") == "") | F.greatest(*[F.contains("text", F.lit(m)) for m in MARKS]) | (hashes[2] % 100 >= rate)
    rows = rows.select(
        "doc_id",
        "text",
        "n",
        F.when(plain, "plain").when(hashes[3] % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(*cuts).alias("_a"),
        F.greatest(*cuts).alias("_b"),
    )
    group = lambda count: F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), group(F.col("_a")), group(F.col("_b") - F.col("_a")), F.lit(r"((?s:.*))\z"))
    order = F.when(F.col("form") == "spm", "<S>$3<P>$1<M>$2").otherwise("<P>$1<S>$3<M>$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))
    return rows.select("doc_id", "n", "form", *[_part(p).alias(name) for p, name in enumerate(("prefix", "middle", "suffix"))], "output")


def _part(number: int):
    """Prefix, middle or suffix (0, 1, 2) of an example; null if it is plain."""
    after = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    parts = F.split("output", "<[PSM]>")
    return F.when(F.col("form") == "psm", F.get(parts, F.lit(after["psm"][number]))).when(F.col("form") == "spm", F.get(parts, F.lit(after["spm"][number])))


def original_text():
    """The text from which an example was made, exactly, from its ``form`` and ``output`` alone."""
    return F.when(F.col("form") == "plain", F.col("output")).otherwise(F.concat(_part(0), _part(1), _part(2)))
