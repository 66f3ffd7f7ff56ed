"""Customer identity: ids that appear to be one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.functions.text import normalize_email
from almacen.operators.components import connected_components
from almacen.plans import curated
from almacen.plans.model import CUSTOMERS
from almacen.sources.landed import Landed


def customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Customer ids linked by a shared address (trimmed, lower-cased) or an
    exact phone, over every accepted version; clusters of two or more ids."""
    raw = Landed(spark, source).customers
    chk = curated.checked(CUSTOMERS, raw).where(F.size("reasons") == 0)
    phone = F.col(curated.RAW_PREFIX + "telefono") if "telefono" in raw.columns else F.lit(None)
    email = normalize_email(F.col("email"))
    links = chk.select("customer_id", F.concat(F.lit("e:"), email).alias("link")).unionByName(
        chk.select("customer_id", F.concat(F.lit("t:"), F.when(phone != "", phone)).alias("link")))
    links = links.where(F.col("link").isNotNull())
    comp = connected_components(links, node="customer_id", link="link")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("customer_id", F.col("component").cast("int").alias("cluster_id"),
                    "cluster_size"))
