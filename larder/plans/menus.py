"""The history of menus: which name and price each product had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import money
from larder.operators.merge import last_write_wins
from larder.plans.detail import VALID_FOREVER
from larder.plans.staging import DOCUMENT_START


def menu_versions(restaurant_docs: DataFrame) -> DataFrame:
    """Each restaurant's menus: ``version`` counts them, ``next_ts`` is when the next one came (null for the last)."""
    in_time = Window.partitionBy("restaurant_key").orderBy("update_ts")
    return (restaurant_docs.where((F.col("update_ts") > F.lit(DOCUMENT_START).cast("timestamp_ntz")) & (F.size("menu") > 0))
            .select(F.col("_id").alias("restaurant_key"), "update_ts", "menu").dropDuplicates(["restaurant_key", "update_ts"])
            .withColumns({"version": F.row_number().over(in_time), "next_ts": F.lead("update_ts").over(in_time)}))


def menu_price_history(restaurant_docs: DataFrame) -> DataFrame:
    """One row per restaurant, product and unbroken run of menu versions with the same name and price.

    A run ends (``active_to``) when the next version changes or drops the product, and
    stays open until 2099-12-31 if no version follows. A product that returns starts a new
    row, so the periods of one product in one restaurant never overlap. Versions without a
    menu count as never written. Prices lose their fraction, as in the product dimension.
    """
    forever = F.lit(VALID_FOREVER).cast("timestamp_ntz")
    versions = (menu_versions(restaurant_docs).where(F.length("restaurant_key") > 0)
                .withColumn("next_ts", F.coalesce("next_ts", forever)))
    items = versions.select("restaurant_key", "version", "update_ts", "next_ts", F.posexplode("menu").alias("position", "item"))
    listed = last_write_wins(items.select(
        "restaurant_key", "version", "update_ts", "next_ts", "position", F.coalesce("item._id", F.lit("")).alias("product_id"),
        F.coalesce("item.name", F.lit("")).alias("product_name"),
        money(F.coalesce(F.col("item.price").cast("decimal(38,10)").cast("long"), F.lit(0))).alias("product_price")),
        ["restaurant_key", "version", "product_id"], [F.desc("position")])
    by_version = Window.partitionBy("restaurant_key", "product_id").orderBy("version")
    described = F.struct("product_name", "product_price")
    goes_on = (F.lag("version").over(by_version) == F.col("version") - 1) & (F.lag(described).over(by_version) == described)
    runs = listed.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    return (runs.withColumn("run", F.sum("starts").over(by_version))
            .groupBy("restaurant_key", "product_id", "product_name", "product_price", "run")
            .agg(F.min("update_ts").alias("active_from"), F.max("next_ts").alias("active_to")).drop("run"))
