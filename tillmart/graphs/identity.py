"""Identity resolution for accounts that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, trim

from tillmart.operators.components import connected_components
from tillmart.operators.skew import lookup_join


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster the ids in (`customer_id`, `email`) rows into connected components linked by shared emails.

    A cluster is identified by its smallest id. Placeholder emails and values without '@' create no edges.
    Each account links only to the smallest id with the same email, so n accounts sharing one produce n edges.
    """
    accounts = accounts.filter(col("customer_id").isNotNull())
    normalized_email = lower(trim("email"))
    account_emails = accounts.filter(
        normalized_email.contains("@") & ~normalized_email.endswith(".invalid")
    ).select(normalized_email.alias("address"), col("customer_id").alias("a"))
    shared_emails = (
        account_emails.groupBy("address")
        .agg(F.min("a").alias("b"), F.max("a").alias("largest"))
        .filter(col("b") != col("largest"))
    )
    members = connected_components(
        lookup_join(account_emails, shared_emails, "address")
    )

    cluster_sizes = members.groupBy("root").agg((count("*") + 1).alias("cluster_size"))
    clustered = lookup_join(members, cluster_sizes, "root").unionByName(
        cluster_sizes.withColumn("node", col("root"))
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(clustered.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("root", "customer_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
