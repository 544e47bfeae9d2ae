"""Patterns that the texts of rejected messages share.

A text gives several patterns, from one that keeps its structure to ones that keep ever
less; an asterisk stands for any text.  Each message is counted under the most telling
pattern that enough messages share, so a few patterns cover all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import decoded_messages

# Messages that must share a pattern; those without such a pattern fall under "*".
LEAST_SHARED = 3


def patterns(text: Column) -> Column:
    """The patterns of a text, from the most to the least telling; the last is ``*``."""
    # Values: quoted text that no colon follows, and numbers.
    values = F.regexp_replace(text, r'"[^"]*"(?!\s*:)|(?<![\w"])-?\d[\w.+:-]*', "*")
    # A field that was cut off, or what follows the closing brace.
    cut = F.regexp_replace(values, r"(?s)^(.*[,{])[^,{}]*$|^(.*\})[^}]+$", "$1$2*")
    first_key = F.regexp_replace(cut, r"(?s)^([^:]*:).*$", "$1*")
    start = F.concat(F.left(text, F.lit(1)), F.lit("*"))
    return F.array(values, cut, first_key, start, F.lit("*"))


def shared_patterns(rejects: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Each pattern of rejected texts (``value_text``, ``reason``) with its messages and one example.

    A null text has the pattern NULL.  Texts are counted by value first, so that one that
    repeats often is taken apart once.
    """
    texts = rejects.groupBy("reason", "value_text").agg(F.count(F.lit(1)).alias("n"))
    found = F.when(F.col("value_text").isNotNull(), patterns(F.col("value_text")))
    levels = texts.select("reason", "value_text", "n", F.posexplode_outer(found).alias("level", "pattern"))
    shared = levels.groupBy("reason", "pattern").agg(F.sum("n").alias("shared_by"))
    enough = (F.col("shared_by") >= least_shared) | F.col("pattern").isNull() | (F.col("pattern") == "*")
    best = F.min(F.struct("level", "pattern", "n")).alias("best")
    chosen = levels.join(shared, ["reason", "pattern"], "left").where(enough).groupBy("reason", "value_text").agg(best)
    return chosen.groupBy("reason", "best.pattern").agg(F.sum("best.n").alias("n_messages"), F.min("value_text").alias("example"))


def rejected_payload_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patterns of all rejected messages of the topic, with how many messages have each."""
    text = F.when(F.col("reason").isNotNull(), F.col("_text"))
    messages = decoded_messages(spark, data_dir, TOPIC, extra={"value_text": lambda: text})
    return shared_patterns(messages.where("reason IS NOT NULL").select("reason", "value_text"))
