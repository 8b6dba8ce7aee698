"""RFM scoring of paying users by purchase recency, frequency and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_payment, extract_product_ids
from shoptrail.functions.times import epoch_seconds, is_valid_time
from shoptrail.plans.ranking import RANK, with_rank
from shoptrail.storage.scratch import materialize_with_aggregate

_NUM_SCORE_BUCKETS = 5


def compute_rfm_scores(actions: DataFrame) -> DataFrame:
    """Return each buyer's last payment time, payment count and item count, each scored 1 to 5.

    A score increases by one for every quintile boundary strictly below the user's value, so equal
    values get equal scores. The exact boundaries come from a single distributed sort.
    """
    item_count = F.coalesce(
        F.array_size(F.array_remove(extract_product_ids(), "")), F.lit(0)
    )
    payments = actions.filter(is_payment() & is_valid_time()).distinct()
    buyers, num_buyers = materialize_with_aggregate(
        payments.groupBy("user_id").agg(
            F.max("action_time").alias("last_pay_time"),
            F.count("*").alias("pay_count"),
            F.sum(item_count).alias("item_count"),
        ),
        F.count("*"),
    )
    measures = {
        "recency_score": epoch_seconds("last_pay_time"),
        "frequency_score": F.col("pay_count"),
        "volume_score": F.col("item_count"),
    }
    measure_values = F.posexplode(F.array(*measures.values())).alias("measure", "value")
    ranked = with_rank(
        buyers.select("user_id", measure_values), ["measure"], ["value", "user_id"]
    )
    quintile_ranks = [
        -(-num_buyers * bucket // _NUM_SCORE_BUCKETS)
        for bucket in range(1, _NUM_SCORE_BUCKETS)
    ]
    boundary_rows = ranked.filter(F.col(RANK).isin(quintile_ranks)).collect()
    boundaries = {(row.measure, row[RANK]): row.value for row in boundary_rows}
    return buyers.withColumns(
        {
            name: 1
            + sum(
                (value > boundaries.get((index, rank))).cast("int")
                for rank in quintile_ranks
            )
            for index, (name, value) in enumerate(measures.items())
        }
    )
