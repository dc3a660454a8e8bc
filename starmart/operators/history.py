"""Keep every version of a dimension's rows, from extract to extract.

The history is a table with one partition per extract, named by its date.  A
partition holds only the rows that are new or differ from their last version.
It is renamed into place when complete, so an extract is in the history whole
or not at all, and loading it again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.tables import check_keys, folder_names, publish_folder


def read_history(extract: DataFrame, path: str) -> DataFrame:
    """All versions written to ``path``, in the columns of ``extract`` and ``valid_from``; none before the first load."""
    schema = extract.withColumn("valid_from", F.lit(None).cast("date")).schema
    spark = extract.sparkSession
    if not any(name.startswith("valid_from=") for name in folder_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def load_extract(extract: DataFrame, path: str, key: str, valid_from: str) -> bool:
    """Add the versions that ``extract`` brings; returns False if the history already has this extract.

    Rows missing from the extract keep their last version.  NULLs are equal,
    and text is compared as stored.  An extract with repeated keys is refused,
    and extracts are loaded in the order of their dates.
    """
    spark = extract.sparkSession
    loaded = sorted(name.removeprefix("valid_from=") for name in folder_names(spark, path) if name.startswith("valid_from="))
    if valid_from in loaded:
        return False
    if loaded and valid_from < loaded[-1]:
        raise ValueError(f"the extract of {valid_from} comes after that of {loaded[-1]}")
    check_keys(extract, [key])
    row = F.struct(*extract.columns)
    last = read_history(extract, path).groupBy(F.col(key).alias("_key")).agg(F.max_by(row, "valid_from").alias("_last"))
    changed = extract.join(last, F.col(key) == F.col("_key"), "left").where(F.isnull("_last") | ~row.eqNullSafe(F.col("_last")))
    staged = f"{path}.writing-{uuid.uuid4().hex}"
    changed.select(extract.columns).write.parquet(staged)
    publish_folder(spark, staged, f"{path}/valid_from={valid_from}")
    return True


def versions(history: DataFrame, key: str) -> DataFrame:
    """``history`` with ``valid_to``, the day before the next version, and whether it is the ``first`` one."""
    order = Window.partitionBy(key).orderBy("valid_from")
    return history.withColumns(
        {"valid_to": F.date_sub(F.lead("valid_from").over(order), 1), "first": F.isnull(F.lag("valid_from").over(order))}
    )


def spend_by_version(history: DataFrame, customer_days: DataFrame) -> DataFrame:
    """Per version of a customer, the days with sales and the net spend while it was valid.

    ``customer_days`` is the customer sales fact.  Days before the first
    version count in the first one, so no row of the fact is lost.
    """
    valid = versions(history, "customer_id").select("customer_id", "valid_from", "valid_to", "first", "country")
    days = customer_days.select(F.col("customer_id").alias("buyer"), F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("day"), "total_amount")
    started = F.col("first") | (F.col("day") >= F.col("valid_from"))
    lasts = F.isnull("valid_to") | (F.col("day") <= F.col("valid_to"))
    sold = valid.join(days, (F.col("customer_id") == F.col("buyer")) & started & lasts, "left")
    return sold.groupBy("customer_id", "valid_from", "valid_to", "country").agg(
        F.count("day").alias("sales_days"), F.sum("total_amount").cast("decimal(28,2)").alias("net_spent")
    )
