"""Employee keys that belong to one person, told by the email addresses they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyflow.functions.cleaning import strip_email_whitespace
from tidyflow.sources.workspace import run_folder


def _saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared folder and read back, so that no round runs the earlier ones again."""
    path = run_folder(df.sparkSession, "person-keys")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def employee_key_groups(changes: DataFrame) -> DataFrame:
    """Each ``employee_id`` with the smallest one of its person and the number of that person's keys.

    Keys that ever had one address belong together, through chains of any
    length. Addresses are compared in upper case and without white space;
    one without an ``@`` between other characters links nothing.

    In each round a key takes the smallest label found at its addresses, and
    then the label of that label, which halves long chains.
    """
    address = F.upper(strip_email_whitespace(F.col("email")))
    used = _saved(changes.select("employee_id", address.alias("address")).where(F.col("address").rlike("(?s).@.")).distinct())
    shared = used.groupBy("address").agg(F.count(F.lit(1)).alias("keys")).where("keys > 1").select("address")
    links = _saved(used.join(shared, "address"))
    labels = _saved(links.select("employee_id", F.col("employee_id").alias("person_id")).distinct())
    while True:
        at_address = links.join(labels, "employee_id").groupBy("address").agg(F.min("person_id").alias("person_id"))
        nearest = links.join(at_address, "address").groupBy("employee_id").agg(F.min("person_id").alias("via"))
        above = labels.select(F.col("employee_id").alias("via"), F.col("person_id").alias("above"))
        closer = _saved(nearest.join(above, "via").select("employee_id", F.least("via", "above").alias("person_id")))
        before = labels.withColumnRenamed("person_id", "before")
        done = closer.join(before, "employee_id").where("person_id <> before").isEmpty()
        labels = closer
        if done:
            break
    keys = changes.select("employee_id").distinct().join(labels, "employee_id", "left")
    keys = keys.select("employee_id", F.coalesce("person_id", "employee_id").alias("person_id"))
    sizes = keys.groupBy("person_id").agg(F.count(F.lit(1)).alias("key_count"))
    return keys.join(sizes, "person_id").select("employee_id", "person_id", "key_count")
