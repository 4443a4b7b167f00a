"""An exact containment join on token sets, using only built-in Spark functions.

A block matches a template if it contains at least a given fraction of the template's tokens. With tokens
sorted by ascending frequency, a match must contain a token from the template's prefix (prefix filtering).
Only rare tokens are therefore used as join keys, and length and positional filters prune most candidates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    col,
    collect_set,
    explode,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
)

from wardline.errors import RequestError
from wardline.sources.scratch import materialize


def containment_join(
    blocks: DataFrame, templates: DataFrame, threshold: float
) -> DataFrame:
    """Return the (`block`, `template`) pairs whose `containment` (`overlap` / template size) is at least `threshold`.

    `blocks` is keyed by `block` and `templates` by `template`. Keys can be of any type, and both inputs have a
    `tokens` array. Tokens are deduplicated, rows with the same key are merged, and empty sets match nothing.
    """
    if not 0 < threshold <= 1:
        raise RequestError("A containment threshold must be above 0 and at most 1.")
    template_tokens = templates.select("template", explode("tokens").alias("token"))
    # Materialized tables have size statistics, so Spark broadcasts these if and only if there are few templates.
    vocabulary = materialize(template_tokens.select("token").distinct().repartition(1))
    # Out-of-vocabulary tokens cannot add to an overlap, and dropping them makes the filters more selective.
    block_tokens = materialize(
        blocks.select("block", explode("tokens").alias("token")).join(
            vocabulary, "token"
        )
    )
    ranks = materialize(_rank_by_frequency(vocabulary, block_tokens))

    min_overlap = ceil(size("wanted") * lit(Decimal(str(threshold)))).cast("int")
    prefixes = (
        _ordered_sets(template_tokens, ranks, "template", "wanted")
        .withColumn("needed", min_overlap)
        .select(
            "*",
            posexplode(F.slice("wanted", 1, size("wanted") - col("needed") + 1)).alias(
                "missed", "rank"
            ),
        )
    )
    block_sets = _ordered_sets(block_tokens, ranks, "block", "held")
    postings = block_sets.select("*", posexplode("held").alias("passed", "rank"))
    length_filter = size("held") >= col("needed")
    positional_filter = size("held") - col("passed") >= col("needed")
    is_first_shared_token = ~arrays_overlap(F.slice("wanted", 1, "missed"), "held")
    return (
        postings.join(materialize(prefixes.repartition(1)), "rank")
        .where(length_filter & positional_filter & is_first_shared_token)
        .withColumn("overlap", size(array_intersect("wanted", "held")))
        .where("overlap >= needed")
        .select(
            "block",
            "template",
            "overlap",
            (col("overlap") / size("wanted")).alias("containment"),
        )
    )


def _rank_by_frequency(vocabulary: DataFrame, block_tokens: DataFrame) -> DataFrame:
    """Rank tokens by ascending frequency. The global window is bounded by the template vocabulary, not the corpus."""
    counts = block_tokens.select("token").union(vocabulary).groupBy("token").count()
    return counts.select(
        "token", row_number().over(Window.orderBy("count", "token")).alias("rank")
    )


def _ordered_sets(
    tokens: DataFrame, ranks: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    return (
        tokens.join(ranks, "token")
        .groupBy(key_col)
        .agg(sort_array(collect_set("rank")).alias(output_col))
    )
