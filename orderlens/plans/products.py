"""Products that the same persons buy, for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.materialize import materialize

CHUNK = 200  # products of a basket that meet others in one row


def product_buyers(items: DataFrame, clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Each product with each person who got it in a delivered order, in any of its lines."""
    delivered = clean.filter("order_status = 'delivered'").select("order_id", "customer_id")
    persons = delivered.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    return items.select("order_id", "product_id").join(persons, "order_id").select("product_id", "customer_unique_id").distinct()


def similar_products(buyers: DataFrame, places: int = 5) -> DataFrame:
    """For each product the products that share most of its buyers: persons with both over persons with either.

    Persons who bought one product only link nothing, and they are most of a popular product's buyers, so they leave
    before the join. Persons with the same basket are joined once, with their number: a pair that a million persons
    bought is one row. Each pair is then summed once, for both directions.
    """
    buyers = materialize(buyers)
    sizes = buyers.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    baskets = buyers.groupBy("customer_unique_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket")).filter(
        F.size("basket") > 1).groupBy("basket").agg(F.count(F.lit(1)).alias("persons"))
    # A basket is cut into chunks and each two of them meet in a row of their own, so that a basket of very many
    # products is dealt over many tasks. Within a row each pair comes up once.
    starts = F.sequence(F.lit(1), F.size("basket"), F.lit(CHUNK))
    meetings = (
        baskets.select("persons", F.transform(starts, lambda i: F.slice("basket", i, CHUNK)).alias("chunks"))
        .select("persons", "chunks", F.posexplode("chunks").alias("i", "left"))
        .select("persons", "left", F.posexplode(F.slice("chunks", F.col("i") + 1, F.size("chunks"))).alias("apart", "right"))
        .repartition("left", "right")
    )
    later = F.when(F.col("apart") == 0, F.slice("right", F.col("at") + 2, CHUNK)).otherwise(F.col("right"))
    pairs = meetings.select("persons", "apart", "right", F.posexplode("left").alias("at", "a")).select(
        "a", "persons", F.explode(later).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("persons").alias("shared_buyers"))
    sized = shared.join(sizes.select(F.col("product_id").alias("a"), F.col("buyers").alias("n_a")), "a").join(
        sizes.select(F.col("product_id").alias("b"), F.col("buyers").alias("n_b")), "b")
    similarity = F.col("shared_buyers") / (F.col("n_a") + F.col("n_b") - F.col("shared_buyers"))
    both = sized.select(F.inline(F.array(*[
        F.struct(F.col(x).alias("product_id"), F.col(y).alias("similar_product_id"), "shared_buyers",
                 similarity.alias("similarity"))
        for x, y in (("a", "b"), ("b", "a"))])))
    # Spark keeps only each task's best rows of a product before it shuffles them for this rank.
    best = Window.partitionBy("product_id").orderBy(F.col("similarity").desc(), "similar_product_id")
    return both.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= places).select(
        "product_id", "place", "similar_product_id", "shared_buyers", "similarity")
