"""A sample of the loyalty data that can be handed out: whole customers under codes that nobody can trace back."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.plans.loyalty import purchases_with_membership
from patronage.sources.store import job_folder, publish
from patronage.sources.tables import load_many

#: Environment variable that holds the secret when none is given.
SECRET = "PATRONAGE_SAMPLE_SECRET"


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as lower-case hex, by built-in functions alone."""
    key = hashlib.sha256(secret.encode()).digest() + bytes(32)  # a block of 64 bytes
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def purchase_sample(purchases: DataFrame, menu: DataFrame, members: DataFrame, secret: str, one_in: int = 10) -> DataFrame:
    """All priced purchases of about one customer in ``one_in``, with ``customer_code`` in place of the customer's id.

    The code alone decides who is drawn, so a customer has all their rows in the
    sample or none.  Without the secret, neither codes nor choice can be worked out
    from a customer id.  Rows are dropped where purchases are read, before any join.
    """
    code = keyed_hash(F.col("customer_id"), secret)
    drawn = F.conv(F.substring(code, 1, 15), 16, 10).cast("bigint") % one_in == 0
    rows = purchases_with_membership(purchases.where(drawn), menu, members)
    return rows.select(code.alias("customer_code"), "order_date", "product_name", "price", "member")


def publish_purchase_sample(purchases: DataFrame, menu: DataFrame, members: DataFrame, secret: str, out_dir: str) -> DataFrame:
    """Write the sample, in place of an earlier one, sorted by code so that the order of rows tells nothing."""
    sample = purchase_sample(purchases, menu, members, secret)
    return publish(sample.repartitionByRange("customer_code").sortWithinPartitions("customer_code", "order_date", "product_name"), f"{out_dir}/purchase_sample")


def run_purchase_sample_publish(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Publish the sample; without a secret, given or in the environment, a new one is made up and forgotten."""
    secret = secret or os.environ.get(SECRET) or secrets.token_hex(32)
    tables = load_many(spark, root, "purchases", "menu", "members")
    return publish_purchase_sample(*tables, secret, job_folder(spark, "purchase_sample_publish", source=root))
