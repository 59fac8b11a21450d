"""Market basket analysis of items frequently bought by the same users."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.analytics.traffic import PURCHASE
from shoppulse.functions.fields import null_safe_equals, all_not_null
from shoppulse.operators.joins import lookup_join
from shoppulse.session import materialize, shuffle_partitions


def items_bought_together(
    behavior: DataFrame, min_baskets: int = 2, support_denominator: int = 1000
) -> DataFrame:
    """Mine association rules with FP-growth: `(given_items, item_id, cnt, confidence, lift)`.

    A basket is the set of all items a user bought. An itemset is frequent if it appears in at least
    `min_baskets` baskets and has a support of at least `1 / support_denominator`. Itemset size is
    not capped. Each item in a frequent itemset is the consequent of one rule, whose antecedent
    `given_items` lists the other items in ascending order, separated by commas.
    """
    purchases = behavior.filter(
        null_safe_equals("behavior", PURCHASE) & all_not_null("user_id", "item_id")
    )
    user_items = materialize(purchases.select("user_id", "item_id").distinct())
    basket_count = user_items.agg(F.count_distinct("user_id")).first()[0]
    min_support_count = max(min_baskets, math.ceil(basket_count / support_denominator))

    # Prune infrequent items so that basket size is bounded by the number of frequent items.
    item_counts = user_items.groupBy("item_id").agg(F.count("*").alias("item_cnt"))
    frequent_items = materialize(
        item_counts.filter(F.col("item_cnt") >= min_support_count)
    )
    baskets = materialize(
        lookup_join(user_items, frequent_items, ["item_id"], "left_semi")
        .groupBy("user_id")
        .agg(F.collect_list("item_id").alias("items"))
        .filter(F.size("items") > 1)
    )
    fp_growth = FPGrowth(
        minSupport=(min_support_count - 0.5) / max(baskets.count(), min_support_count),
        numPartitions=shuffle_partitions(behavior.sparkSession),
    )
    mined_itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        (F.size("items") > 1) & (F.col("freq") >= min_support_count)
    )
    itemsets = materialize(
        mined_itemsets.select(
            F.sort_array("items").alias("set"), F.col("freq").alias("cnt")
        )
    )

    singleton_itemsets = frequent_items.select(F.array("item_id"), "item_cnt")
    support_counts = itemsets.union(singleton_itemsets).toDF("given", "given_cnt")
    rules = itemsets.withColumn("item_id", F.explode("set"))
    rules = rules.withColumn("given", F.array_remove("set", F.col("item_id")))
    confidence = F.col("cnt") / F.col("given_cnt")
    return lookup_join(
        lookup_join(rules, support_counts, ["given"]), frequent_items, ["item_id"]
    ).select(
        F.array_join(F.col("given").cast("array<string>"), ",").alias("given_items"),
        "item_id",
        "cnt",
        confidence.alias("confidence"),
        (confidence * basket_count / F.col("item_cnt")).alias("lift"),
    )
