"""First-come, first-served conflict resolution for claims that each require two unique keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.operators.graph import label_groups
from hazeline.operators.joins import join_summary, union_by_name
from hazeline.operators.ranking import with_global_row_number
from hazeline.session import checkpoint, generate_shared_path, get_shuffle_partitions

MAX_CLAIMS_PER_TASK = 200_000


def resolve_claims(
    claims: DataFrame, max_claims_per_task: int = MAX_CLAIMS_PER_TASK
) -> DataFrame:
    """Return the sequence number (``turn``) of each claim granted under sequential processing.

    ``claims`` has three columns: a unique integer sequence number and two keys. A claim is
    granted if no earlier granted claim holds either key. A rejected claim holds no keys, so an
    outcome can depend on an arbitrarily long chain of earlier claims.

    A claim that is first on both keys is always granted, and all conflicting claims are rejected.
    This resolves most claims with joins alone, including those on hot keys. The rest are grouped
    and sorted once, then processed in order within tasks of bounded size.
    """
    encoded = checkpoint(
        _encode_keys_by_first_turn(claims.toDF("turn", "left", "right"))
    )
    first_on_both_keys = encoded.where("turn = left and turn = right")
    scheduled = _schedule_claims(
        checkpoint(_drop_conflicting_claims(encoded, first_on_both_keys)),
        max_claims_per_task,
    )
    granted = []
    for step in range(scheduled.agg(F.zeroifnull(F.max("step") + 1)).first()[0]):
        batch = scheduled.where(F.col("step") == step)
        granted.append(
            checkpoint(
                _process_claims_in_order(
                    _drop_conflicting_claims(batch, union_by_name(granted))
                    if step
                    else batch
                )
            )
        )
    return union_by_name([first_on_both_keys, *granted]).select("turn")


def _encode_keys_by_first_turn(claims: DataFrame) -> DataFrame:
    encoded = claims
    for key in ("left", "right"):
        first_claims = claims.groupBy(key).agg(F.min("turn").alias(f"first_{key}"))
        encoded = join_summary(encoded, first_claims, key)
    return encoded.select("turn", "first_left", "first_right").toDF(*claims.columns)


def _drop_conflicting_claims(claims: DataFrame, granted: DataFrame) -> DataFrame:
    non_conflicting = claims.join(granted, "left", "left_anti").join(
        granted, "right", "left_anti"
    )
    return non_conflicting.select(claims.columns)


def _schedule_claims(claims: DataFrame, batch_size: int) -> DataFrame:
    """Assign each claim a ``task`` and ``step`` so that its dependencies are processed first.

    Claims that share no key, directly or transitively, are independent. Each connected component
    is sorted and processed ``batch_size`` claims per step. Components are distributed over at least
    as many tasks as there are shuffle partitions, each with at most twice ``batch_size`` claims per
    step. The schedule is written partitioned by step, so each step reads only its own claims.
    """
    spark = claims.sparkSession
    edges = claims.select("turn", F.explode(F.array("left", "right")))
    ranked = with_global_row_number(
        label_groups(claims, "turn", edges, "group"), ["group", "turn"], "place"
    )
    group_offsets = ranked.groupBy("group").agg(F.min("place").alias("start"))
    task_size = min(ranked.count() // get_shuffle_partitions(spark) + 1, batch_size)
    scheduled = join_summary(ranked, group_offsets, "group").selectExpr(
        *claims.columns,
        f"start div {task_size} as task",
        f"(place - start) div {batch_size} as step",
    )
    staging_path = generate_shared_path(spark, "claims")
    scheduled.write.partitionBy("step").parquet(staging_path)
    return spark.read.schema(scheduled.schema).parquet(staging_path)


def _process_claims_in_order(claims: DataFrame) -> DataFrame:
    def resolve_task(task_claims):
        sorted_claims = task_claims.sort_by("turn").select(["turn", "left", "right"])
        claimed_left = set()
        claimed_right = set()
        granted_mask = []
        for left, right in zip(
            sorted_claims["left"].to_pylist(), sorted_claims["right"].to_pylist()
        ):
            granted_mask.append(left not in claimed_left and right not in claimed_right)
            if granted_mask[-1]:
                claimed_left.add(left)
                claimed_right.add(right)
        return sorted_claims.filter(granted_mask)

    return claims.groupBy("task").applyInArrow(
        resolve_task, "turn bigint, left bigint, right bigint"
    )
