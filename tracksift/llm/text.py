"""Column expressions over text shared by the operators.

A word is a maximal run of characters other than space, tab, newline,
vertical tab, form feed and carriage return.  A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
NON_BLANK = r"[^\x20\x09-\x0D]"

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def pass_few_texts(spark: SparkSession) -> None:
    """Hand rows to Python 4 MB at a time, unless the session sets another size.

    Spark's own 64 MB are held several times over by each task: while the batch
    grows, in its copy in Python, and once more on the way back.
    """
    if spark.conf.get(BATCH_BYTES) == "67108864b":
        spark.conf.set(BATCH_BYTES, "4m")


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def n_words(text: Column) -> Column:
    """Number of words of a text as a long."""
    return F.size(words(text)).cast("long")


def let(value: Column, body) -> Column:
    """Evaluate value once and use it in body, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)
