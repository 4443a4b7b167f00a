"""Find exact duplicate documents, even in a corpus heavily skewed towards one text.

Duplicates are aggregated in three stages. Each groups by both the digest and the full content, so a hash
collision never merges different texts:

1. Each task reduces to one row per text. Its rows share a salt, so Spark's partial aggregation does this.
2. The per-task results are merged by digest and salt, which spreads a hot key over many reducers.
3. The per-salt results, a bounded number per text, are merged by digest.

Documents are then joined back to their groups, with the largest groups salted for that join too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    least,
    length,
    lit,
    pmod,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wardline.llm.corpus import select_texts
from wardline.llm.words import WHITE_SPACE
from wardline.sources.scratch import materialize

# Maximum number of digests broadcast as hot keys. Any other digest accounts for under 0.1% of the rows.
_MAX_SALTED_GROUPS = 1000
_ROWS_PER_SALT = 100


def without_white_space(text: Column) -> Column:
    """Remove whitespace. Chained literal replacements operate on bytes and are much faster than one regex."""
    return reduce(
        lambda acc, character: replace(acc, lit(character)), WHITE_SPACE, text
    )


def sha256(content: Column) -> Column:
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `digest` for each input row.

    Among texts that are equal after `normalise`, the one with the most code points is kept. Ties go to
    the smallest id, nulls last. By default, null, empty and blank texts form one group.
    Duplicate rows all count towards `group_size`, and all are marked `kept` if their id is `keep_id`.
    """
    hashed_docs = (
        select_texts(docs)
        .select(
            "doc_id",
            length("text").alias("length"),
            normalise(col("text")).alias("content"),
        )
        .withColumn("digest", digest(col("content")))
    )
    groups = materialize(_aggregate_by_content(hashed_docs, salts))
    # Without hash collisions the digest alone identifies a group, which avoids shuffling the text again.
    if groups.where("told_by is not null").isEmpty():
        members = _salted_join_groups(
            hashed_docs.select("doc_id", "digest"), groups, salts
        )
    else:
        members = _salted_join_groups(hashed_docs, groups, salts).where(
            "told_by is null or told_by = content"
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def _aggregate_by_content(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content. `told_by` holds the content on a digest collision and is otherwise null."""
    sort_key = struct(
        (-col("length")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
    )
    per_salt = (
        hashed_docs.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(sort_key).alias("winner"), count("*").alias("copies"))
    )
    groups = (
        per_salt.repartition("digest")
        .groupBy("digest", "content")
        .agg(
            F.min("winner")["doc_id"].alias("keep_id"),
            F.sum("copies").alias("group_size"),
        )
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.select(
        "digest",
        "keep_id",
        "group_size",
        when(has_collision, col("content")).alias("told_by"),
    )


def _salted_join_groups(docs: DataFrame, groups: DataFrame, salts: int) -> DataFrame:
    """Join on `digest`, salting the documents of large groups and replicating the group row for each salt."""
    largest_groups = groups.orderBy(desc("group_size"), "digest").limit(
        _MAX_SALTED_GROUPS
    )
    salt_counts = largest_groups.groupBy("digest").agg(
        least(ceil(F.sum("group_size") / _ROWS_PER_SALT), lit(salts))
    )
    salt_count = coalesce("spread", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = df.join(
            broadcast(salt_counts.toDF("digest", "spread")), "digest", "left"
        )
        return with_salt_count.withColumn("salt", salt).drop("spread")

    replicated_groups = add_salt(groups, explode(sequence(lit(0), salt_count - 1)))
    # Every row has a group, but an inner join would compute each digest twice because of its implicit null check.
    return add_salt(docs, pmod(xxhash64("doc_id"), salt_count)).join(
        replicated_groups, ["digest", "salt"], "left"
    )
