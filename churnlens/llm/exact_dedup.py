"""Exact copies by progressive refinement, with built-in functions only.

Most texts differ from all others in their length or their first characters.
Only texts that agree with another in both are read in full and hashed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.columns import broadcast_if_small, stored, with_plain_names
from churnlens.session import work_path

RESULT_COLUMNS = ["keep_id", "group_size", "kept"]


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 64) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Adds ``keep_id`` (the largest id of the group), ``group_size`` and
    ``kept``, true for exactly one row of each group. Texts are equal when
    identical; null counts as empty. Of rows that share the largest id one
    stays, chosen by the hash of the row. Null ids lose to all others, and
    ``keep_id`` is null only if all ids of the group are. Input columns named
    like a result column are replaced; all others pass through.

    Length and head are counted with map-side aggregation. The groups found
    are stored in the shared folder, without texts, and joined to the rows: by
    broadcast while they are few, so that no text moves, else by a shuffle, where
    Spark splits the partition of a large group.
    """
    own = [c for c in docs.columns if c not in RESULT_COLUMNS or c in (id_col, text_col)]
    plain, names = with_plain_names(docs.select(*[f"`{c}`" for c in own]))
    return _exact_copies(plain, names[id_col], names[text_col], head_chars).toDF(*own, *RESULT_COLUMNS)


def _exact_copies(docs: DataFrame, id_col: str, text_col: str, head_chars: int) -> DataFrame:
    spark, columns = docs.sparkSession, docs.columns
    identity, text = F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(*columns, F.octet_length(text).alias("_size"), F.xxhash64(F.substring(text, 1, head_chars)).alias("_head"))
    sizes = sized.groupBy("_size").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_size")
    heads = sized.groupBy("_size", "_head").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").join(sizes, "_size", "left_semi")

    folder = work_path(spark, "exact_copies", fresh=True)
    repeated = broadcast_if_small(stored(heads.select("_size", "_head"), f"{folder}/heads"))
    read = sized.join(repeated, ["_size", "_head"]).select("_size", "_head", identity.alias("_id"), F.sha2(text, 256).alias("_full"))
    same_id = read.groupBy("_size", "_head", "_full", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    summary = same_id.groupBy("_size", "_head", "_full").agg(
        F.sum("_rows").alias("_members"), F.max(F.struct("_id", "_rows")).alias("_keep")
    )
    groups = broadcast_if_small(stored(summary.where("_members > 1"), f"{folder}/groups"))

    in_group = (sized["_size"] == groups["_size"]) & (sized["_head"] == groups["_head"]) & (F.sha2(text, 256) == groups["_full"])
    one_left = F.coalesce(F.col("_keep._rows"), F.lit(1)) == 1
    result = [
        F.when(F.col("_members").isNull(), identity).otherwise(F.col("_keep._id")).alias("keep_id"),
        F.coalesce("_members", F.lit(1)).cast("bigint").alias("group_size"),
    ]
    is_largest = identity.eqNullSafe(F.col("_keep._id"))
    found = sized.join(groups, in_group, "left").where(one_left).select(*columns, *result, (F.col("_members").isNull() | is_largest).alias("kept"))
    tied = groups.where(~one_left)
    if tied.isEmpty():
        return found
    members = sized.join(broadcast_if_small(tied), in_group)
    hashable = [F.col(f.name) for f in docs.schema if "map<" not in f.dataType.simpleString()]
    turn = F.row_number().over(Window.partitionBy("_full", identity).orderBy(F.xxhash64(*hashable)))
    return found.unionByName(members.withColumn("_turn", turn).select(*columns, *result, (is_largest & (F.col("_turn") == 1)).alias("kept")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the columns of ``docs``."""
    plain, names = with_plain_names(docs)
    return _exact_copies(plain, names[id_col], names[text_col], 64).where("kept").select(*plain.columns).toDF(*docs.columns)
